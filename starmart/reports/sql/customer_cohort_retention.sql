WITH purchases AS (
    SELECT
        *,
        date_trunc('month', min(date_actual) OVER (PARTITION BY customer_unique_id))::DATE
            AS cohort_month
    FROM delivered_rows
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, date_actual)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_unique_id) AS active_customers,
    sum(price)::DECIMAL(20, 2) AS revenue,
    round((100 * active_customers / cohort_size)::DECIMAL(32, 9), 1)::DECIMAL(4, 1) AS retention_pct
FROM purchases
JOIN (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM purchases
    GROUP BY ALL
) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

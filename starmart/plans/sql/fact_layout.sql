SELECT
    year,
    month,
    count(*) AS row_count,
    min(date_sk) AS first_date_sk,
    max(date_sk) AS last_date_sk,
    count(DISTINCT seller_id) AS sellers,
    sum(price)::DECIMAL(20, 2) AS price_total,
    sum(freight_value)::DECIMAL(20, 2) AS freight_total
FROM star_rows
GROUP BY ALL

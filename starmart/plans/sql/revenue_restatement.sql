SELECT
    (yyyymm // 100)::SMALLINT AS year,
    (yyyymm % 100)::SMALLINT AS month,
    coalesce(sum(reported), 0)::DECIMAL(20, 2) AS revenue_before,
    coalesce(sum(restated), 0)::DECIMAL(20, 2) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(20, 2) AS revenue_change,
    count(*) FILTER (reported IS NULL) AS orders_added,
    count(*) FILTER (restated IS NULL) AS orders_removed,
    count(*) FILTER (reported <> restated) AS orders_changed
FROM (
    SELECT date_sk // 100 AS yyyymm, order_id, sum(price) AS reported
    FROM delivered_rows GROUP BY ALL
)
FULL JOIN (
    SELECT date_sk // 100 AS yyyymm, order_id, sum(price) AS restated
    FROM fact_incremental_merge WHERE order_status = 'delivered' GROUP BY ALL
) USING (yyyymm, order_id)
GROUP BY yyyymm

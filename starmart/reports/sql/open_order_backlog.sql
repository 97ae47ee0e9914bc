WITH kept AS (
    SELECT purchased_at::DATE AS placed, delivered_at::DATE AS closed, estimated_at::DATE AS due
    FROM order_timelines
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT
    date_actual,
    count(placed) FILTER (placed = date_actual) AS placed_orders,
    count(placed) FILTER (coalesce(closed > date_actual, true)) AS open_orders,
    count(placed) FILTER (coalesce(closed > date_actual, true) AND due < date_actual)
        AS overdue_orders
FROM calendar_days
LEFT JOIN kept ON placed <= date_actual
GROUP BY date_actual

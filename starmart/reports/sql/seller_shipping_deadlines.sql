SELECT
    seller_id,
    count(*) AS shipments,
    count(*) FILTER (shipped_at > deadline) AS late_shipments,
    round((100 * late_shipments / shipments)::DECIMAL(32, 9), 1)::DECIMAL(4, 1) AS late_pct,
    round(
        (avg(date_diff('second', deadline, shipped_at) / 3600) FILTER (shipped_at > deadline))
            ::DECIMAL(32, 7),
        2
    )::DECIMAL(20, 2) AS avg_hours_late
FROM (
    SELECT order_id, seller_id, min(as_time) AS deadline
    FROM raw_order_items
    JOIN readings ON text = shipping_limit_date
    GROUP BY ALL
)
JOIN order_timelines USING (order_id)
WHERE seller_id <> '' AND deadline IS NOT NULL AND shipped_at IS NOT NULL
GROUP BY seller_id

SELECT
    year(purchased_at)::SMALLINT AS year,
    month(purchased_at)::SMALLINT AS month,
    stage,
    count(*) AS orders_count,
    median(seconds // 60) AS median_minutes
FROM (
    SELECT
        purchased_at,
        date_diff('second', purchased_at, approved_at) AS approval,
        date_diff('second', approved_at, shipped_at) AS handling,
        date_diff('second', shipped_at, delivered_at) AS transit
    FROM order_timelines
) UNPIVOT (seconds FOR stage IN (approval, handling, transit))
WHERE purchased_at IS NOT NULL AND seconds >= 0
GROUP BY ALL

SELECT
    payment_type,
    count(*) AS orders_count,
    sum(payment_value)::DECIMAL(20, 2) AS amount_paid,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(32, 9), 1)::DECIMAL(4, 1)
        AS order_share_pct
FROM (SELECT DISTINCT ON (order_id) * FROM star_rows)
GROUP BY payment_type

SELECT
    order_status,
    round((100 * order_rows / sum(order_rows) OVER ())::DECIMAL(32, 9), 1)::DECIMAL(4, 1)
        AS share_pct
FROM rows_per_status

SELECT
    *,
    (row_number() OVER (PARTITION BY payment_type ORDER BY amount DESC, order_id))::INTEGER
        AS payment_rank
FROM rounded_payments
QUALIFY payment_rank <= 3

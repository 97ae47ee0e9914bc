SELECT * EXCLUDE (payment_type)
FROM raw_order_payments
LEFT JOIN dim_payment_type USING (payment_type)

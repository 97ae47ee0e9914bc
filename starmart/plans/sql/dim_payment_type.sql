SELECT (row_number() OVER (ORDER BY payment_type))::INTEGER AS payment_type_sk, payment_type
FROM raw_order_payments
WHERE payment_type <> ''
GROUP BY payment_type

-- Every staged payment row, with its amount and installments.
SELECT p.*, v.as_number AS amount, n.as_int AS installments
FROM raw_order_payments p
LEFT JOIN readings v ON v.text = p.payment_value
LEFT JOIN readings n ON n.text = p.payment_installments

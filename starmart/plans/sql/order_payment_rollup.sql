SELECT
    order_id,
    round(sum(amount), 2)::DECIMAL(20, 2) AS total_payment_value,
    sum(installments)::BIGINT AS total_installments,
    first(payment_type ORDER BY amount DESC, payment_type) AS dominant_payment_type
FROM typed_payments
GROUP BY ALL

SELECT
    order_id,
    as_smallint AS payment_sequential,
    payment_type,
    installments AS payment_installments,
    amount::DECIMAL(26, 18) AS payment_value
FROM typed_payments p
LEFT JOIN readings ON text = p.payment_sequential

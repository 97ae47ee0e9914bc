SELECT order_id, payment_type, round(p.amount, 2)::DECIMAL(20, 2) AS amount FROM typed_payments p

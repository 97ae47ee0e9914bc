FROM rounded_payments ORDER BY amount DESC, order_id, payment_type

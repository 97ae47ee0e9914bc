SELECT order_id, purchased_at::DATE AS date_actual FROM typed_orders WHERE purchased_at IS NOT NULL

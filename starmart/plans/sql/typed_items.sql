-- Every staged item row, with its number and amounts.
SELECT i.*, n.as_smallint AS item_number, p.as_money AS item_price, f.as_money AS item_freight
FROM raw_order_items i
LEFT JOIN readings n ON n.text = i.order_item_id
LEFT JOIN readings p ON p.text = i.price
LEFT JOIN readings f ON f.text = i.freight_value

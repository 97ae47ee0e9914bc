-- The fact rows that count as revenue.
FROM star_rows WHERE order_status = 'delivered'

SELECT
    payment_installments,
    count(*) AS orders_count,
    round(avg(payment_value)::DECIMAL(32, 9), 2)::DECIMAL(20, 2) AS avg_amount_paid
FROM (SELECT DISTINCT ON (order_id) * FROM star_rows)
GROUP BY ALL
ORDER BY payment_installments

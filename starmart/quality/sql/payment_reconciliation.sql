SELECT
    order_id,
    coalesce(i.n, 0) AS item_rows,
    coalesce(p.n, 0) AS payment_rows,
    coalesce(prices + freights, prices, freights)::DECIMAL(20, 2) AS billed,
    round(amounts, 2)::DECIMAL(20, 2) AS paid,
    (paid - billed)::DECIMAL(20, 2) AS difference,
    CASE
        WHEN item_rows = 0 THEN 'no_items'
        WHEN payment_rows = 0 THEN 'no_payments'
        WHEN i.readable < i.n OR p.readable < p.n THEN 'incomplete'
        WHEN difference > 0 THEN 'overpaid'
        WHEN difference < 0 THEN 'underpaid'
        ELSE 'matched'
    END AS outcome
FROM (
    SELECT order_id, count(*) AS n, count(item_price + item_freight) AS readable,
        sum(item_price) AS prices, sum(item_freight) AS freights
    FROM typed_items GROUP BY ALL
) i
FULL JOIN (
    SELECT order_id, count(*) AS n, count(amount) AS readable, sum(amount) AS amounts
    FROM typed_payments GROUP BY ALL
) p USING (order_id)
WHERE order_id <> ''

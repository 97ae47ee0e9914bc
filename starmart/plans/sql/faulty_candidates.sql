-- The candidates that stop a refresh.
SELECT c.*
FROM fact_candidates c
LEFT JOIN order_payment_rollup USING (order_id)
WHERE NOT loadable
    OR length(rtrim(order_id, ' ')) > 50
    OR abs(price + freight_value) >= 100000000
    OR abs(total_payment_value) >= 100000000
    OR total_installments NOT BETWEEN -32768 AND 32767

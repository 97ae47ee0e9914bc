SELECT
    seller_state,
    seller_id,
    revenue,
    rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC, seller_id) AS rank_in_state
FROM seller_totals

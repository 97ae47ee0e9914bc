SELECT
    seller_state,
    rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC, seller_id) AS rank_in_state,
    * EXCLUDE (seller_state) RENAME (revenue AS total_revenue)
FROM seller_totals
QUALIFY seller_state IS NOT NULL AND rank_in_state <= 3
ORDER BY ALL

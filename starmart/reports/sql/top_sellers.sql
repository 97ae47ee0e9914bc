SELECT (rank() OVER (ORDER BY revenue DESC, seller_id))::INTEGER AS seller_rank, *
FROM seller_totals
QUALIFY seller_rank <= 10
ORDER BY seller_rank

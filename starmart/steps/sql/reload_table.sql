FROM cell_counts WHERE table_name = 'orders'

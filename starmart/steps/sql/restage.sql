FROM staging_row_counts

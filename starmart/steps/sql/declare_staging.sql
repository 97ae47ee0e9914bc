SELECT table_name, row_count AS waiting_rows, 0::BIGINT AS stored_rows FROM staging_row_counts

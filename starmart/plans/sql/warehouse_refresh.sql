SELECT *, NOT EXISTS (FROM source_faults) AND NOT EXISTS (FROM faulty_candidates) AS published
FROM warehouse_row_counts
ORDER BY row_count DESC, table_name

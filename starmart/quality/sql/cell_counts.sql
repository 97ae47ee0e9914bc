SELECT
    table_name,
    row_count,
    count(column_name) - count(text) AS null_cells,
    count(*) FILTER (text = '') AS empty_cells,
    coalesce(sum(length(text)), 0)::BIGINT AS characters
FROM staging_row_counts
LEFT JOIN staged_cells USING (table_name)
GROUP BY ALL
ORDER BY row_count DESC, table_name

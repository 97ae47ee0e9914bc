SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS filled_count,
    count(text) AS distinct_count,
    min(length(text))::INTEGER AS min_length,
    max(length(text))::INTEGER AS max_length,
    first(text ORDER BY n DESC, text) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM staged_columns
LEFT JOIN (SELECT *, count(*) AS n FROM staged_cells WHERE text <> '' GROUP BY ALL)
    USING (table_name, column_name)
GROUP BY ALL

WITH findings AS (
    SELECT
        file_id,
        table_name,
        width,
        count(*) FILTER (record_number > 0) AS records,
        min(record_number) FILTER (unclosed OR record_number > 0 AND len(fields) <> width) AS bad
    FROM csv_files
    LEFT JOIN csv_records USING (file_id)
    LEFT JOIN (SELECT table_name, count(*) AS width FROM staged_columns GROUP BY ALL)
        USING (table_name)
    GROUP BY ALL
)
SELECT
    file_id,
    table_name,
    CASE WHEN width IS NULL THEN 'unknown_table' WHEN bad IS NULL THEN 'ok' ELSE 'malformed' END
        AS status,
    CASE status WHEN 'ok' THEN records END AS record_count,
    CASE status WHEN 'malformed' THEN bad END AS first_bad_record
FROM findings

WITH judged AS (
    SELECT
        table_name,
        column_name,
        text,
        length(rtrim(text, ' ')) AS size,
        CASE
            WHEN column_name SIMILAR TO '.*(item_id|sequential|score|qty)' THEN as_smallint IS NULL
            WHEN column_name SIMILAR TO '.*(installments|length|_g|_cm)' THEN as_int IS NULL
            WHEN column_name SIMILAR TO '.*(payment_value|_lat|_lng)' THEN as_number IS NULL
            WHEN column_name SIMILAR TO 'price|freight_value' THEN as_money IS NULL
            WHEN column_name SIMILAR TO '.*_(timestamp|at|date)' THEN as_time IS NULL
            WHEN column_name SIMILAR TO '.*_state' THEN size > 2
            WHEN column_name SIMILAR TO '.*_prefix' THEN size > 10
            WHEN column_name SIMILAR TO '.*_(status|type)' THEN size > 20
            WHEN column_name SIMILAR TO '.*_id' THEN size > 50
            ELSE size > 100
        END AS violates
    FROM staged_cells
    JOIN readings USING (text)
    WHERE text <> ''
)
SELECT
    table_name,
    column_name,
    count(text) AS checked_count,
    count(*) FILTER (violates) AS violation_count,
    min(text) FILTER (violates) AS smallest_violation
FROM staged_columns
LEFT JOIN judged USING (table_name, column_name)
WHERE column_name NOT LIKE 'review_comment%'
GROUP BY ALL

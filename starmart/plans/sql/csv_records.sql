-- The records of the landed files. A line end or comma separates after an even number of quotes.
WITH lines AS (
    SELECT
        file_id,
        unnest(string_split(content, chr(10))) AS line,
        generate_subscripts(string_split(content, chr(10)), 1) AS nth,
        len(string_split(content, chr(10))) AS line_count
    FROM csv_files
), marked AS (
    SELECT
        *,
        length(line) - length(replace(line, '"', '')) AS quotes,
        (sum(quotes) OVER (PARTITION BY file_id ORDER BY nth) - quotes) % 2 = 0 AS starts
    FROM lines
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY file_id ORDER BY nth) - 1 AS record_number
    FROM marked
    WHERE NOT (starts AND nth = line_count AND line = '')
), joined AS (
    SELECT
        file_id,
        record_number,
        sum(quotes) % 2 = 1 AS unclosed,
        regexp_replace(
            string_agg(line || if(nth < line_count, chr(10), ''), '' ORDER BY nth), '\r?\n$', ''
        ) AS record
    FROM numbered
    GROUP BY ALL
)
SELECT
    file_id,
    record_number,
    unclosed,
    [
        replace(regexp_replace(nullif(field, ''), '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"')
        FOR field IN regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS fields
FROM joined

-- What each staged text stands for as an integer, a number, money or a time; null if unreadable.
SELECT
    text,
    CASE WHEN text SIMILAR TO ' *[+-]?\d+ *' THEN try_cast(trim(text) AS INTEGER) END AS as_int,
    try_cast(as_int AS SMALLINT) AS as_smallint,
    CASE WHEN text SIMILAR TO ' *[+-]?\d{1,8}(\.\d{1,18})? *'
        THEN try_cast(trim(text) AS DECIMAL(28, 18))
    END AS as_number,
    try_cast(round(as_number, 2) AS DECIMAL(10, 2)) AS as_money,
    CASE WHEN text SIMILAR TO ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
        AND trim(text) NOT LIKE '0000%'
        THEN try_cast(trim(text) AS TIMESTAMP)
    END AS as_time
FROM (SELECT text FROM staged_cells UNION SELECT order_purchase_timestamp FROM order_updates)

WITH sold AS (
    SELECT category, product_id, year, sum(price) AS amount, count(*) AS units
    FROM delivered_rows
    GROUP BY ALL
), compared AS (
    SELECT *, round((old_amount * (units - old_units) / old_units)::DECIMAL(32, 6), 2) AS volume
    FROM sold
    FULL JOIN (
        SELECT category, product_id, year + 1 AS year, amount AS old_amount, units AS old_units
        FROM sold
    ) USING (category, product_id, year)
)
SELECT
    category,
    year::SMALLINT AS year,
    coalesce(sum(old_amount), 0)::DECIMAL(20, 2) AS prev_year_revenue,
    coalesce(sum(amount) FILTER (old_units IS NULL), 0)::DECIMAL(20, 2) AS new_products,
    coalesce(sum(-old_amount) FILTER (units IS NULL), 0)::DECIMAL(20, 2) AS lost_products,
    coalesce(sum(volume), 0)::DECIMAL(20, 2) AS volume_effect,
    coalesce(sum(amount - old_amount - volume), 0)::DECIMAL(20, 2) AS price_effect,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM compared
WHERE year IN (2017, 2018)
GROUP BY ALL

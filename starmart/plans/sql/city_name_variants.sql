WITH spellings AS (
    SELECT state, city, count(*) AS row_count
    FROM (
        SELECT customer_state AS state, customer_city AS city FROM raw_customers
        UNION ALL SELECT seller_state, seller_city FROM raw_sellers
        UNION ALL SELECT geolocation_state, geolocation_city FROM raw_geolocation
    )
    WHERE state <> '' AND city <> ''
    GROUP BY ALL
)
SELECT
    *,
    regexp_replace(trim(lower(strip_accents(city)), ' '), ' +', ' ', 'g') AS city_key,
    first(city) OVER (PARTITION BY state, city_key ORDER BY row_count DESC, city) AS standard_city
FROM spellings

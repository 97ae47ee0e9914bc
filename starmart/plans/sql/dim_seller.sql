SELECT
    (row_number() OVER (ORDER BY seller_id))::INTEGER AS seller_sk,
    seller_id,
    seller_city,
    seller_state,
    seller_zip_code_prefix
FROM (SELECT DISTINCT ON (seller_id) * FROM raw_sellers WHERE seller_id <> '' ORDER BY ALL)

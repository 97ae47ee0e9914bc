FROM raw_sellers WHERE seller_state IS NOT NULL

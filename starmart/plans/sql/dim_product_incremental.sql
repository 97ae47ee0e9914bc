WITH winners AS (
    SELECT DISTINCT ON (product_id)
        * EXCLUDE (changed_at, batch_number),
        min(batch_number) OVER (PARTITION BY product_id) AS first_batch
    FROM accepted_product_updates
    ORDER BY changed_at DESC, update_id DESC
),
merged AS (
    FROM winners
    UNION ALL BY NAME
    SELECT * EXCLUDE (product_sk) FROM dim_product ANTI JOIN winners USING (product_id)
),
unchanged AS (
    SELECT * EXCLUDE (update_id, first_batch) FROM merged
    INTERSECT
    SELECT * EXCLUDE (product_sk) FROM dim_product
)
SELECT
    (row_number() OVER (ORDER BY start_sk, first_batch, product_id))::INTEGER AS product_sk,
    merged.* EXCLUDE (update_id, first_batch),
    start_sk,
    update_id,
    CASE
        WHEN start_sk IS NULL THEN 'inserted'
        WHEN product_id IN (SELECT product_id FROM unchanged) THEN 'kept'
        ELSE 'updated'
    END AS action
FROM merged
LEFT JOIN (SELECT product_id, product_sk AS start_sk FROM dim_product) USING (product_id)

SELECT *, staging_rows - warehouse_rows AS rows_filtered
FROM (SELECT count(*) AS staging_rows FROM raw_order_items)
POSITIONAL JOIN (SELECT count(*) FILTER (loadable) AS warehouse_rows FROM fact_candidates)

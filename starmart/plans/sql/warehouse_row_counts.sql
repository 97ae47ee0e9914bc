UNPIVOT (
    SELECT
        (SELECT count(*) FROM calendar_days) AS dim_date,
        (SELECT count(*) FROM dim_customer) AS dim_customer,
        (SELECT count(*) FROM dim_product) AS dim_product,
        (SELECT count(*) FROM dim_seller) AS dim_seller,
        (SELECT count(*) FROM dim_order_status) AS dim_order_status,
        (SELECT count(*) FROM dim_payment_type) AS dim_payment_type,
        (SELECT count(*) FROM fact_candidates WHERE loadable) AS fact_order_items
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
ORDER BY row_count DESC, table_name

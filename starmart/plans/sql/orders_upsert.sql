SELECT
    * EXCLUDE (purchased_at, approved_at, shipped_at, delivered_at, estimated_at),
    NULL::BIGINT AS update_id,
    'kept' AS action
FROM order_timelines
ANTI JOIN latest_updates USING (order_id)
UNION ALL BY NAME
SELECT
    * EXCLUDE (changed_at, exported_at),
    if(order_id IN (SELECT order_id FROM order_timelines), 'updated', 'inserted') AS action
FROM latest_updates

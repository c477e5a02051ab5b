WITH changes AS (
    SELECT *, data['id'] AS id FROM envelopes WHERE source_table = 'order_head' AND data['id'] != ''
),
removals AS (
    SELECT id, max(arrival) AS removed FROM (
        SELECT id, arrival FROM changes WHERE change_type = 'delete'
        UNION ALL
        SELECT old['id'], arrival FROM changes WHERE change_type = 'update' AND old['id'] NOT IN ('', id)
    ) GROUP BY id
),
live_rows AS (
    SELECT id, json_object(
        'order_id', id,
        'member_id', last(data['member_id'] ORDER BY arrival) FILTER (map_contains(data, 'member_id')),
        'status', last(data['status'] ORDER BY arrival) FILTER (map_contains(data, 'status')),
        'amount', last(data['total'] ORDER BY arrival) FILTER (map_contains(data, 'total'))
    ) AS image
    FROM changes LEFT JOIN removals USING (id) WHERE arrival > coalesce(removed, 0) GROUP BY id
)
SELECT 'order_state' AS topic, CAST(json_object('order_id', id) AS VARCHAR) AS msg_key, CAST(image AS VARCHAR) AS msg_value
FROM live_rows FULL JOIN removals USING (id)

WITH texts AS (
    SELECT msg_key, key_doc ->> 'member_id' AS member_id, key_doc ->> 'sku_id' AS sku_id, doc ->> 'qty' AS qty
    FROM (SELECT *, CASE WHEN json_valid(msg_key) THEN msg_key END AS key_doc FROM last_keyed)
    WHERE topic = 'cart_state' AND msg_value IS NOT NULL
)
SELECT msg_key, TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE msg_key), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) FROM texts

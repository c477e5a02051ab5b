-- Definitions shared by the .sql file of each job.
WITH
records AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, shard, log_offset) AS arrival,
           CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END END AS doc
    FROM (SELECT shard, log_offset, arrived_at, body, count(*) AS deliveries FROM change_feed GROUP BY ALL)
),
parsed AS (
    SELECT *, doc ->> 'database' AS source_db, doc ->> 'table' AS source_table,
           doc ->> 'type' AS change_type, doc ->> 'ts' AS ts,
           CASE WHEN regexp_full_match(doc ->> 'ts', '[0-9]{1,10}')
                THEN to_timestamp(CAST(doc ->> 'ts' AS BIGINT)) END AS event_time,
           CASE WHEN json_type(doc, 'data') = 'OBJECT' THEN CAST(doc -> 'data' AS MAP(VARCHAR, VARCHAR)) END AS data,
           CASE WHEN json_type(doc, 'old') = 'OBJECT' THEN CAST(doc -> 'old' AS MAP(VARCHAR, VARCHAR)) END AS old
    FROM records
),
envelopes AS (SELECT * FROM parsed WHERE source_table IS NOT NULL AND data IS NOT NULL),

rule_actions AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, seq) AS change_no,
           lead(arrived_at) OVER per_table AS valid_to, lead(action) OVER per_table AS ended_by
    FROM (
        SELECT seq, arrived_at, doc, doc ->> 'op' AS op, if(op = 'd', 'removal', 'put') AS action,
               if(op = 'd', doc ->> '$.before.source_table', doc ->> '$.after.source_table') AS source_table
        FROM (SELECT DISTINCT seq, arrived_at, CASE WHEN json_valid(body) THEN body END AS doc FROM rule_changes)
    )
    WHERE source_table IS NOT NULL
    WINDOW per_table AS (PARTITION BY source_table ORDER BY arrived_at, seq)
),
all_rules AS (
    SELECT *, coalesce(sink_pk, 'id') AS key_column,
           if(rtrim(sink_columns, ',') = '', [], string_split(rtrim(sink_columns, ','), ',')) AS names,
           coalesce(regexp_full_match(sink_table, '[A-Za-z_][A-Za-z0-9_]*') AND NOT list_contains(names, '')
                    AND list_unique(names) = len(names) AND list_contains(names, key_column), false) AS usable
    FROM (
        SELECT * FROM route_rules
        UNION ALL BY NAME
        SELECT seq, change_no, op, arrived_at AS valid_from, valid_to, ended_by, source_table,
               doc ->> '$.before.source_table' AS former_source,
               doc ->> '$.after.source_type' AS source_type, doc ->> '$.after.sink_table' AS sink_table,
               doc ->> '$.after.sink_type' AS sink_type, doc ->> '$.after.sink_columns' AS sink_columns,
               doc ->> '$.after.sink_pk' AS sink_pk, doc ->> '$.after.sink_extend' AS sink_extend
        FROM rule_actions WHERE action = 'put'
    )
),
listed_rules AS (SELECT * FROM all_rules WHERE rule_no IS NOT NULL),
snapshot_rules AS (
    SELECT * FROM listed_rules WHERE source_table IS NOT NULL
    QUALIFY rule_no = max(rule_no) OVER (PARTITION BY source_table)
),
puts AS (SELECT * FROM all_rules WHERE seq IS NOT NULL),
final_rules AS (SELECT * FROM puts WHERE ended_by IS NULL),

-- Under the rule snapshot.
routed AS (
    SELECT e.*, r.sink_table, r.names, r.key_column, nullif(e.data[r.key_column], '') AS pk
    FROM envelopes e JOIN snapshot_rules r ON r.source_table = e.source_table AND r.usable
),
writes AS (SELECT * FROM routed WHERE pk IS NOT NULL),
cells AS (
    SELECT sink_table, pk, col, nullif(data[col], '') AS val,
           arrival, arrived_at, arrival_day, shard, log_offset, source_db, change_type, event_time
    FROM (SELECT *, unnest(names) AS col FROM writes) WHERE map_contains(data, col)
),
last_cells AS (SELECT * FROM cells QUALIFY arrival = max(arrival) OVER (PARTITION BY sink_table, pk, col)),
cell_history AS (SELECT * FROM cells UNION ALL BY NAME SELECT *, 0 AS arrival FROM dim_store),
current_cells AS (SELECT * FROM cell_history QUALIFY arrival = max(arrival) OVER (PARTITION BY sink_table, pk, col)),
deletions AS (SELECT sink_table, pk, max(arrival) AS deleted FROM writes WHERE change_type = 'delete' GROUP BY ALL),

-- Under the rule in force at each envelope's arrival.
live_routed AS (
    SELECT e.*, r.seq AS rule_seq, r.sink_table, r.names, r.key_column, nullif(e.data[r.key_column], '') AS pk
    FROM envelopes e JOIN puts r
      ON r.source_table = e.source_table AND r.usable
     AND e.arrived_at >= r.valid_from AND e.arrived_at < coalesce(r.valid_to, 'infinity')
),
live_cells AS (
    SELECT sink_table, pk, col, nullif(data[col], '') AS val, arrival, key_column
    FROM (SELECT *, unnest(names) AS col FROM live_routed WHERE pk IS NOT NULL) WHERE map_contains(data, col)
),

order_lines AS (
    SELECT shard, log_offset, arrival, data['id'] AS line_id, data['sku_id'] AS sku_id, data['member_id'] AS member_id
    FROM envelopes WHERE source_table = 'order_line' AND change_type = 'insert'
),

keyed_records AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, shard, log_offset, topic) AS arrival,
           CASE WHEN json_valid(msg_value) THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END AS doc
    FROM (SELECT DISTINCT * FROM keyed_changelog WHERE msg_key IS NOT NULL)
),
last_keyed AS (SELECT * FROM keyed_records QUALIFY arrival = max(arrival) OVER (PARTITION BY topic, msg_key))

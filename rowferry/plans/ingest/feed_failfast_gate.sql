WITH marked AS (
    SELECT shard, log_offset, body IS NOT NULL AND (doc IS NULL OR (r.usable IS TRUE AND data IS NULL)) AS fatal
    FROM parsed LEFT JOIN snapshot_rules r USING (source_table)
)
SELECT shard, count(*) AS records, count(*) FILTER (fatal) AS fatal_records, min(stop) AS first_fatal_offset,
       count(*) FILTER (stop IS NULL OR log_offset < stop) AS records_before
FROM (SELECT *, min(if(fatal, log_offset, NULL)) OVER (PARTITION BY shard) AS stop FROM marked)
GROUP BY shard

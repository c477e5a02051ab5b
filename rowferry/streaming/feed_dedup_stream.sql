SELECT arg_min(shard, arrival) AS shard, arg_min(log_offset, arrival) AS log_offset, min(arrived_at) AS arrived_at,
       count(*) AS records, CAST(sum(deliveries) AS BIGINT) AS deliveries
FROM records WHERE body IS NOT NULL GROUP BY body

SELECT sink_table, pk, count(*) AS est_writes, (SELECT count(*) FROM writes) AS total_writes
FROM writes GROUP BY sink_table, pk HAVING count(*) > 0.0005 * (SELECT count(*) FROM writes)

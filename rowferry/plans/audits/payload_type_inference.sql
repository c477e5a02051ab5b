WITH counted AS (
    SELECT sink_table, col, count(val) AS n_values, CAST(max(length(val)) AS INTEGER) AS max_length,
           MAP {
               'boolean': count(*) FILTER (val IN ('true', 'false')),
               'bigint': count(*) FILTER (regexp_full_match(val, '-?(0|[1-9][0-9]{0,17})')),
               'decimal': count(*) FILTER (regexp_full_match(val, '-?(0|[1-9][0-9]{0,17})(\.[0-9]+)?')),
               'date': count(*) FILTER (
                   regexp_full_match(val, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(val AS DATE) >= DATE '0001-01-01'),
               'string': count(val)
           } AS fits
    FROM cells GROUP BY sink_table, col
),
chosen AS (
    SELECT *, if(n_values = 0, 'string',
                 [t FOR t IN map_keys(fits) IF fits[t] * 100 >= n_values * 95][1]) AS inferred_type
    FROM counted
)
SELECT sink_table, col, n_values, inferred_type, n_values - fits[inferred_type] AS misfits, max_length FROM chosen

SELECT seq, op, source_table, sink_table, sink_columns, key_column, valid_from, valid_to, ended_by,
       (SELECT count(*) FROM envelopes e
        WHERE e.source_table = r.source_table
          AND e.arrived_at >= r.valid_from AND e.arrived_at < coalesce(r.valid_to, 'infinity')) AS envelopes
FROM puts r

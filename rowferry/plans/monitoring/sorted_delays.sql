SELECT source_table, list_sort(list(epoch_us(arrived_at) // 1000 - epoch_ms(event_time))) AS delays
FROM envelopes WHERE event_time IS NOT NULL GROUP BY ALL

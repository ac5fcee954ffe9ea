SELECT source_table, log_partition, lag(log_offset) OVER w + 1 AS first_missing, log_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing, lag(broker_ts) OVER w AS before_ts, broker_ts AS after_ts
FROM (
    SELECT 'truck_messages' AS source_table, log_partition, log_offset, broker_ts FROM truck_messages
    UNION ALL SELECT 'phone_messages', log_partition, log_offset, broker_ts FROM phone_messages
)
WINDOW w AS (PARTITION BY source_table, log_partition ORDER BY log_offset)
QUALIFY missing > 0

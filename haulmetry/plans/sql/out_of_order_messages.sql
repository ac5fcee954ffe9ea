SELECT log_partition, log_offset, truck_id, event_ts, max(event_ts) OVER earlier AS newest_ts,
    epoch_us(newest_ts) - epoch_us(event_ts) AS behind_us
FROM decoded_messages
WHERE truck_id IS NOT NULL AND lag_us >= -600000000
WINDOW earlier AS (PARTITION BY truck_id ORDER BY broker_ts, log_partition, log_offset
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_us > 0

SELECT log_partition, log_offset, device_id, p.truck_id, broker_ts, reading_id, reading_ts, engine_speed, distance_covered
FROM phone_messages p
LEFT JOIN truck_history h ON h.truck_id = p.truck_id AND reading_ts BETWEEN broker_ts - INTERVAL 5 MINUTE AND broker_ts
QUALIFY row_number() OVER (PARTITION BY log_partition, log_offset ORDER BY reading_ts DESC, reading_id DESC) = 1

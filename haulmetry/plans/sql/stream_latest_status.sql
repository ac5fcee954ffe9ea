SELECT truck_id, event_ts, distance_covered, engine_speed, fuel_consumed, count(*) OVER (PARTITION BY truck_id) AS messages
FROM decoded_messages
WHERE truck_id IS NOT NULL AND all_finite AND lag_us >= -600000000
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC, log_partition DESC, log_offset DESC) = 1

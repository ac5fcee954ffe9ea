SELECT log_partition, log_offset, truck_id, ts_text, distance_covered, engine_speed, fuel_consumed, corrupt
FROM decoded_messages

SELECT DISTINCT truck_id, event_ts, distance_covered, engine_speed, fuel_consumed
FROM decoded_messages
WHERE truck_id IS NOT NULL AND event_ts IS NOT NULL

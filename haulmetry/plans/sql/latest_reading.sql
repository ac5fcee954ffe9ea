SELECT truck_id, reading_id, reading_ts, distance_covered, engine_speed, fuel_consumed
FROM truck_history
WHERE truck_id IS NOT NULL
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY truck_id)

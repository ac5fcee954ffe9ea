SELECT reading_id, truck_id, reading_ts, distance_covered
FROM placed_readings
WHERE distance_covered IS NOT NULL
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY truck_id, reading_ts)

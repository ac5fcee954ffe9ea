SELECT truck_id, trip_no, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS readings,
    avg(engine_speed) AS avg_speed, max(engine_speed) AS max_speed,
    last(distance_covered ORDER BY reading_ts, reading_id) FILTER (distance_covered IS NOT NULL)
        - first(distance_covered ORDER BY reading_ts, reading_id) FILTER (distance_covered IS NOT NULL) AS trip_km
FROM trip_readings
GROUP BY truck_id, trip_no

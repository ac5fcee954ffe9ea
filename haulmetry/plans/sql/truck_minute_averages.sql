SELECT truck_id, date_trunc('minute', reading_ts) AS window_start, count(*) AS readings,
    avg(distance_covered) AS avg_distance, avg(engine_speed) AS avg_speed, avg(fuel_consumed) AS avg_fuel
FROM placed_readings
GROUP BY ALL

SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
    avg(distance_covered) AS avg_distance, avg(engine_speed) AS avg_speed, avg(fuel_consumed) AS avg_fuel
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, reading_ts) - to_minutes(unnest(range(0, 60, 5))) AS window_start
    FROM truck_history WHERE reading_ts IS NOT NULL
)
GROUP BY window_start

SELECT truck_id, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, count(*) AS readings,
    avg(finite_distance) AS avg_distance, avg(finite_speed) AS avg_speed, avg(finite_fuel) AS avg_fuel
FROM punctual_messages
GROUP BY ALL

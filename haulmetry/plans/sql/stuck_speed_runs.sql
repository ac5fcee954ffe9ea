SELECT truck_id, arg_min(reading_id, place) AS first_id, arg_max(reading_id, place) AS last_id,
    min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, engine_speed, count(*) AS readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY truck_id ORDER BY reading_ts, reading_id) AS place,
        place - row_number() OVER (PARTITION BY truck_id, engine_speed ORDER BY reading_ts, reading_id) AS island
    FROM placed_readings WHERE engine_speed IS NOT NULL
)
GROUP BY truck_id, engine_speed, island
HAVING engine_speed > 0 AND count(*) >= 5

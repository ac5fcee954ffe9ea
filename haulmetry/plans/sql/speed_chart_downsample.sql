SELECT reading_id, truck_id, reading_ts, engine_speed,
    row_number() OVER (hourly ORDER BY reading_ts, reading_id) = 1 AS is_first,
    row_number() OVER (hourly ORDER BY reading_ts DESC, reading_id DESC) = 1 AS is_last,
    row_number() OVER (hourly ORDER BY engine_speed, reading_ts, reading_id) = 1 AS is_min,
    row_number() OVER (hourly ORDER BY engine_speed DESC, reading_ts, reading_id) = 1 AS is_max
FROM placed_readings
WHERE engine_speed IS NOT NULL
WINDOW hourly AS (PARTITION BY truck_id, date_trunc('hour', reading_ts))
QUALIFY is_first OR is_last OR is_min OR is_max

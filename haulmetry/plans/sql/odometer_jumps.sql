SELECT reading_id, lag(reading_id) OVER w AS previous_id, truck_id,
    (epoch(reading_ts) - epoch(lag(reading_ts) OVER w))::BIGINT AS gap_seconds,
    distance_covered - lag(distance_covered) OVER w AS delta_km,
    CASE WHEN delta_km < -1 - 1e-9 THEN 'drop' WHEN delta_km > 1 + gap_seconds * 200 / 3600 + 1e-9 THEN 'jump' END AS kind
FROM placed_readings
WHERE distance_covered IS NOT NULL
WINDOW w AS (PARTITION BY truck_id ORDER BY reading_ts, reading_id)
QUALIFY kind IS NOT NULL

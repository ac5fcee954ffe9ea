WITH marked AS (
    SELECT *, coalesce(lag(engine_speed) OVER w > 80 AND epoch(reading_ts) - epoch(lag(reading_ts) OVER w) <= 1800, false) AS goes_on
    FROM placed_readings WHERE engine_speed IS NOT NULL
    WINDOW w AS (PARTITION BY truck_id ORDER BY reading_ts, reading_id)
), numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY truck_id ORDER BY reading_ts, reading_id) AS episode
    FROM marked WHERE engine_speed > 80
)
SELECT truck_id, first(reading_id ORDER BY reading_ts, reading_id) AS first_id, min(reading_ts) AS start_ts,
    max(reading_ts) AS end_ts, (epoch(end_ts) - epoch(start_ts))::BIGINT AS duration_seconds, count(*) AS readings,
    max(engine_speed) AS peak_speed
FROM numbered
GROUP BY truck_id, episode

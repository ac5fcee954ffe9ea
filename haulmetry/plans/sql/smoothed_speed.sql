-- The recurrence is replayed over each row's last 400 readings; older ones weigh less than a double can show.
WITH marked AS (
    SELECT *, coalesce(epoch(reading_ts) - epoch(lag(reading_ts) OVER w) <= 1800, false) AS goes_on
    FROM placed_readings WHERE engine_speed >= 0
    WINDOW w AS (PARTITION BY truck_id ORDER BY reading_ts, reading_id)
), numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY truck_id ORDER BY reading_ts, reading_id) AS trip
    FROM marked
)
SELECT reading_id, truck_id, reading_ts, engine_speed,
    list_reduce(list(engine_speed) OVER recent, lambda before, speed: 0.1 * speed + 0.9 * before) AS smoothed
FROM numbered
WINDOW recent AS (PARTITION BY truck_id, trip ORDER BY reading_ts, reading_id ROWS 400 PRECEDING)

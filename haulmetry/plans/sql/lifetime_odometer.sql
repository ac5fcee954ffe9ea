WITH pairs AS (
    SELECT *, lag(distance_covered) OVER (PARTITION BY truck_id ORDER BY reading_ts, reading_id) AS before,
        CASE WHEN distance_covered < before / 2 AND before - distance_covered > 1 THEN before END AS lost
    FROM placed_readings WHERE distance_covered IS NOT NULL
)
SELECT reading_id, truck_id, reading_ts, distance_covered, count(lost) OVER w AS restarts,
    distance_covered + coalesce(sum(lost) OVER w, 0) AS lifetime_km
FROM pairs
WINDOW w AS (PARTITION BY truck_id ORDER BY reading_ts, reading_id)

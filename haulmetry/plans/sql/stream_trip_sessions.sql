WITH gaps AS (
    SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY truck_id ORDER BY event_ts)) AS gap_us
    FROM punctual_messages
)
SELECT truck_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS readings,
    avg(finite_speed) AS avg_speed, max(finite_speed) AS max_speed
FROM (SELECT *, count(*) FILTER (gap_us > 1800000000) OVER (PARTITION BY truck_id ORDER BY event_ts) AS trip FROM gaps)
GROUP BY truck_id, trip

WITH spans AS (
    SELECT truck_id, reading_ts AS t0, distance_covered AS km0, lead(reading_ts) OVER w AS t1, lead(distance_covered) OVER w AS km1
    FROM distance_points WINDOW w AS (PARTITION BY truck_id ORDER BY reading_ts)
)
SELECT truck_id, t0 AS grid_ts, km0 AS distance_covered, false AS interpolated FROM spans WHERE t0 = date_trunc('minute', t0)
UNION ALL
SELECT truck_id, t, km0 + (km1 - km0) * (epoch(t) - epoch(t0)) / (epoch(t1) - epoch(t0)), true
FROM (
    SELECT *, unnest(generate_series(date_trunc('minute', t0), t1, INTERVAL 1 MINUTE)) AS t
    FROM spans WHERE epoch(t1) - epoch(t0) <= 1800
)
WHERE t > t0 AND t < t1

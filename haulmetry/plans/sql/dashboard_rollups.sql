SELECT grain, series, date_trunc(grain, reading_ts) AS bucket_start, count(*) AS readings,
    count(DISTINCT truck_id) AS trucks, count(*) FILTER (engine_speed > 80) AS speeding,
    min(engine_speed) AS min_speed, avg(engine_speed) AS avg_speed, max(engine_speed) AS max_speed
FROM (
    SELECT *, unnest([truck_id::VARCHAR, 'fleet']) AS series
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM truck_history)
)
WHERE reading_ts IS NOT NULL AND series IS NOT NULL
GROUP BY 1, 2, 3

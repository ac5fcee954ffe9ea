WITH old AS (
    SELECT truck_id, date_trunc('hour', reading_ts) AS hour_start, count(*) AS n, avg(engine_speed) AS old_avg_speed
    FROM truck_history GROUP BY ALL
), new AS (
    SELECT truck_id, date_trunc('hour', reading_ts) AS hour_start, count(*) AS readings,
        avg(engine_speed) AS avg_speed, max(engine_speed) AS max_speed
    FROM history_upsert GROUP BY 1, 2 HAVING bool_or(change_type <> 'kept')
)
SELECT truck_id, hour_start, coalesce(n, 0) AS old_readings, old_avg_speed, readings, avg_speed, max_speed
FROM new LEFT JOIN old USING (truck_id, hour_start)

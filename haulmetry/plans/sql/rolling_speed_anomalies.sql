SELECT reading_id, truck_id, reading_ts, engine_speed, list_avg(before) AS baseline_mean,
    list_stddev_pop(before) AS baseline_std, (engine_speed - baseline_mean) / baseline_std AS z_score
FROM (
    SELECT *, list(engine_speed) OVER (PARTITION BY truck_id ORDER BY reading_ts, reading_id
                                       ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS before
    FROM placed_readings WHERE engine_speed IS NOT NULL
)
WHERE len(before) = 20 AND list_min(before) < list_max(before) AND abs(z_score) > 4

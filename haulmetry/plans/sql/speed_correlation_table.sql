SELECT step_id, truck_id, engine_speed, time_elapsed,
    CASE WHEN count(DISTINCT engine_speed) OVER truck > 1 AND count(DISTINCT time_elapsed) OVER truck > 1
         THEN corr(engine_speed, time_elapsed) OVER truck END AS correlation
FROM driven_steps
WINDOW truck AS (PARTITION BY truck_id)

SELECT step_id, s.truck_id, distance_covered, time_elapsed,
    CASE WHEN count(DISTINCT distance_covered) OVER truck > 1 AND count(DISTINCT time_elapsed) OVER truck > 1
         THEN corr(distance_covered, time_elapsed) OVER truck END AS correlation
FROM running_trip_totals JOIN driven_steps s USING (step_id)
WINDOW truck AS (PARTITION BY s.truck_id)

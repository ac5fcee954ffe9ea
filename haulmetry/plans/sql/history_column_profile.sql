SELECT measure, count(v) AS filled, count(*) - count(v) AS missing, count(*) FILTER (v < 0) AS negative,
    count(DISTINCT v) AS distinct_values, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
    stddev_pop(v) AS std_value, median(v) AS median_value
FROM truck_history UNPIVOT INCLUDE NULLS (v FOR measure IN (distance_covered, engine_speed, fuel_consumed))
GROUP BY measure

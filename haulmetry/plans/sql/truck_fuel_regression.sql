SELECT truck_id, count(*) AS readings, avg(distance_covered) AS mean_distance, avg(fuel_consumed) AS mean_fuel,
    CASE WHEN count(DISTINCT distance_covered) > 1 THEN regr_slope(fuel_consumed, distance_covered) END AS litres_per_km,
    CASE WHEN count(DISTINCT distance_covered) > 1 AND count(DISTINCT fuel_consumed) > 1
         THEN corr(fuel_consumed, distance_covered) ** 2 END AS r_squared
FROM truck_history
WHERE truck_id IS NOT NULL AND distance_covered IS NOT NULL AND fuel_consumed IS NOT NULL
GROUP BY truck_id

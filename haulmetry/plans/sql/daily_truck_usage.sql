SELECT truck_id, reading_ts::DATE AS reading_day, count(*) AS readings,
    coalesce(sum(more_km) FILTER (gap <= 1800 AND more_km > 0), 0) AS km,
    coalesce(sum(more_litres) FILTER (gap <= 1800 AND more_litres > 0), 0) AS litres,
    100 * litres / nullif(km, 0) AS litres_per_100km
FROM (
    SELECT *, epoch(reading_ts) - epoch(lag(reading_ts) OVER w) AS gap,
        distance_covered - lag(distance_covered) OVER w AS more_km, fuel_consumed - lag(fuel_consumed) OVER w AS more_litres
    FROM placed_readings WHERE distance_covered IS NOT NULL AND fuel_consumed IS NOT NULL
    WINDOW w AS (PARTITION BY truck_id ORDER BY reading_ts, reading_id)
)
GROUP BY 1, 2

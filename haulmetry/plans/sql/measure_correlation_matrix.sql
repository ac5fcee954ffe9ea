WITH ranked AS (
    SELECT reading_id, measure, v,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM (SELECT * FROM truck_history WHERE distance_covered + engine_speed + fuel_consumed IS NOT NULL)
    UNPIVOT (v FOR measure IN (distance_covered, engine_speed, fuel_consumed))
    WINDOW by_value AS (PARTITION BY measure ORDER BY v)
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS readings,
    nullif(corr(a.v, b.v), 'NaN'::DOUBLE) AS pearson, nullif(corr(a.mean_rank, b.mean_rank), 'NaN'::DOUBLE) AS spearman
FROM ranked a JOIN ranked b ON a.reading_id = b.reading_id AND a.measure < b.measure
GROUP BY 1, 2

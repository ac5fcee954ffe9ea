WITH m AS (
    SELECT *, nullif(ts_text, '') AS shown, engine_speed * 1.2 AS scaled,
        distance_covered / nullif(engine_speed, 0) AS ratio
    FROM decoded_messages
)
SELECT 'full' AS sink, shown AS ts_text, distance_covered, engine_speed, fuel_consumed,
    scaled AS speed_doubled, NULL::DOUBLE AS distance_engine_ratio FROM m
UNION ALL SELECT 'speed', NULL, NULL, NULL, NULL, scaled, NULL FROM m
UNION ALL SELECT 'ratio', NULL, NULL, NULL, NULL, NULL, ratio FROM m
UNION ALL SELECT 'table', shown, finite_distance, finite_speed, finite_fuel, NULL, NULL FROM m
UNION ALL SELECT 'combined', NULL, NULL, NULL, NULL, scaled, ratio FROM m
UNION ALL SELECT 'combined', NULL, NULL, NULL, NULL, ratio, ratio FROM m
UNION ALL SELECT 'joined', a.shown, a.distance_covered, b.engine_speed, NULL, NULL, NULL
    FROM m a JOIN m b USING (truck_id, ts_text) WHERE a.engine_speed > 80 OR isnan(a.engine_speed)

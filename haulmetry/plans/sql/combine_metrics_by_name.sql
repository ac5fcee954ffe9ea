SELECT reading_id, 'speed' AS branch, speed_doubled, distance_engine_ratio FROM history_speed_metrics
UNION ALL
SELECT reading_id, 'ratio', NULL, distance_engine_ratio FROM history_speed_metrics

SELECT reading_id, truck_id, reading_ts, engine_speed * 1.2 AS speed_doubled,
    distance_covered / nullif(engine_speed, 0) AS distance_engine_ratio
FROM truck_history

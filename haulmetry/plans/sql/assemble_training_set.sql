SELECT example_id, label, [distance_covered, engine_speed, fuel_consumed] AS features
FROM labelled_readings
WHERE label IN (0, 1) AND isfinite(distance_covered) AND isfinite(engine_speed) AND isfinite(fuel_consumed)

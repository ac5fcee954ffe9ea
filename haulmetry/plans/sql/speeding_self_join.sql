SELECT a.reading_id AS speeding_id, b.reading_id AS other_id, truck_id, reading_ts, a.distance_covered, b.engine_speed
FROM speeding_readings a JOIN truck_history b USING (truck_id, reading_ts)

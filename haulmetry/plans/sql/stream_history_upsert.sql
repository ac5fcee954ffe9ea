SELECT truck_id, reading_ts, update_id, u.distance_covered, u.engine_speed, u.fuel_consumed, count(*) AS stored_rows
FROM winning_updates u LEFT JOIN truck_history USING (truck_id, reading_ts)
GROUP BY ALL

SELECT *, 'kept' AS change_type FROM truck_history ANTI JOIN winning_updates USING (truck_id, reading_ts)
UNION ALL
SELECT reading_id, truck_id, reading_ts, u.distance_covered, u.engine_speed, u.fuel_consumed, 'updated'
FROM truck_history JOIN winning_updates u USING (truck_id, reading_ts)
UNION ALL
SELECT (SELECT coalesce(max(reading_id), 0) FROM truck_history) + row_number() OVER (ORDER BY first_update_id),
    truck_id, reading_ts, distance_covered, engine_speed, fuel_consumed, 'inserted'
FROM winning_updates ANTI JOIN truck_history USING (truck_id, reading_ts)

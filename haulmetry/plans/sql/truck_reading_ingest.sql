SELECT t.step_id,
    (SELECT coalesce(max(reading_id), 0) FROM truck_history) + row_number() OVER (ORDER BY t.step_id) AS reading_id,
    t.truck_id,
    replace(strftime(s.step_ts, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS ts_text,
    round_even((coalesce(h.distance_covered, 0) + t.distance_covered) * 100, 0) / 100 AS distance_covered,
    round_even(s.engine_speed * 100, 0) / 100 AS engine_speed,
    round_even((coalesce(h.fuel_consumed, 0) + t.fuel_consumed) * 100, 0) / 100 AS fuel_consumed
FROM stream_trip_state t
JOIN driven_steps s ON s.step_id = t.step_id
LEFT JOIN latest_reading h ON h.truck_id = t.truck_id

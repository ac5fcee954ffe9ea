SELECT DISTINCT *,
    time_elapsed / 3600 * engine_speed AS km,
    0.01 + (least(greatest(engine_speed, 80), 200) - 80) * 0.09 / 120 AS rate,
    km * rate AS litres
FROM trip_steps
WHERE truck_id IS NOT NULL
  AND isfinite(engine_speed) AND engine_speed >= 0 AND isfinite(time_elapsed) AND time_elapsed >= 0

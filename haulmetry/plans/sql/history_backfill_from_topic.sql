WITH firsts AS (
    SELECT *, event_second AS reading_ts FROM decoded_messages
    WHERE truck_id IS NOT NULL AND event_ts IS NOT NULL AND all_finite
    QUALIFY row_number() OVER (PARTITION BY truck_id, event_second, distance_covered, engine_speed, fuel_consumed
                               ORDER BY broker_ts, log_partition, log_offset) = 1
)
SELECT (SELECT coalesce(max(reading_id), 0) FROM truck_history)
        + row_number() OVER (ORDER BY broker_ts, log_partition, log_offset) AS reading_id,
    truck_id, reading_ts, distance_covered, engine_speed, fuel_consumed
FROM firsts ANTI JOIN truck_history USING (truck_id, reading_ts, distance_covered, engine_speed, fuel_consumed)

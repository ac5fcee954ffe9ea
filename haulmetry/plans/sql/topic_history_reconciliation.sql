WITH topic AS (
    SELECT DISTINCT truck_id, event_second AS reading_ts, distance_covered, engine_speed, fuel_consumed, 1 AS published
    FROM decoded_messages WHERE truck_id IS NOT NULL AND event_ts IS NOT NULL AND all_finite
), history AS (
    SELECT DISTINCT * EXCLUDE (reading_id), 1 AS kept
    FROM placed_readings WHERE distance_covered + engine_speed + fuel_consumed IS NOT NULL
)
SELECT truck_id, reading_ts::DATE AS reading_day, count(published + kept) AS in_both,
    count(*) - count(kept) AS topic_only, count(*) - count(published) AS history_only
FROM topic FULL JOIN history USING (truck_id, reading_ts, distance_covered, engine_speed, fuel_consumed)
GROUP BY 1, 2

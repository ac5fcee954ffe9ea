SELECT reading_day, row_number() OVER (PARTITION BY reading_day ORDER BY speeding DESC, truck_id)::INTEGER AS place,
    truck_id, speeding, readings, peak_speed
FROM (
    SELECT reading_ts::DATE AS reading_day, truck_id, count(*) FILTER (engine_speed > 80) AS speeding,
        count(*) AS readings, max(engine_speed) AS peak_speed
    FROM placed_readings WHERE engine_speed IS NOT NULL GROUP BY 1, 2
)
WHERE speeding > 0
QUALIFY place <= 10

SELECT truck_id, date_trunc('hour', ts_text::TIMESTAMP)::TIMESTAMPTZ AS hour_start, count(*) AS readings,
    count(*) FILTER (engine_speed > 80) AS speeding, avg(engine_speed) AS avg_speed,
    max(distance_covered) AS distance_covered, max(fuel_consumed) AS fuel_consumed
FROM truck_reading_ingest
GROUP BY ALL

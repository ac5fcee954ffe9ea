-- Stored readings with the number of their trip.
SELECT *, count(*) FILTER (starts) OVER (PARTITION BY truck_id ORDER BY reading_ts, reading_id) AS trip_no
FROM (
    SELECT *, coalesce(epoch(reading_ts)
        - epoch(lag(reading_ts) OVER (PARTITION BY truck_id ORDER BY reading_ts, reading_id)) > 1800, true) AS starts
    FROM placed_readings
)

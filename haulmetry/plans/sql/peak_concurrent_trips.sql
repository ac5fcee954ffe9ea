-- The peak of an hour falls on its start or on the start of a trip, so only those instants are counted.
WITH hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM trip_sessions
), counted AS (
    SELECT hour_start, instant, count(*) AS trips, count(*) FILTER (instant BETWEEN start_ts AND end_ts) AS under_way
    FROM (SELECT DISTINCT hour_start, greatest(start_ts, hour_start) AS instant FROM hours) JOIN hours USING (hour_start)
    GROUP BY ALL
)
SELECT hour_start, trips, under_way AS peak_trips, instant AS peak_ts
FROM counted
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY under_way DESC, instant) = 1

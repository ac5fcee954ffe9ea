SELECT hour_start, n AS messages, early, late, lags[(50 * n + 99) // 100] AS p50_us,
    lags[(95 * n + 99) // 100] AS p95_us, lags[(99 * n + 99) // 100] AS p99_us, lags[n] AS max_us
FROM (
    SELECT date_trunc('hour', broker_ts) AS hour_start, count(*) AS n, list(lag_us ORDER BY lag_us) AS lags,
        count(*) FILTER (lag_us < 0) AS early, count(*) FILTER (lag_us > 600000000) AS late
    FROM decoded_messages WHERE event_ts IS NOT NULL GROUP BY 1
)

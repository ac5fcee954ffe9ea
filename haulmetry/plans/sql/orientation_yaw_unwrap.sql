WITH changes AS (
    SELECT *, yaw - lag(yaw) OVER (PARTITION BY recording_id ORDER BY sample_no) AS change
    FROM (SELECT DISTINCT recording_id, sample_no, yaw FROM orientation_log WHERE isfinite(yaw))
)
SELECT recording_id, sample_no, yaw,
    sum(CASE WHEN change < -pi() THEN 1 WHEN change > pi() THEN -1 ELSE 0 END)
        OVER (PARTITION BY recording_id ORDER BY sample_no)::BIGINT AS wraps,
    yaw + 2 * pi() * wraps AS unwrapped_yaw
FROM changes

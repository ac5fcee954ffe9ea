WITH valid AS (
    SELECT DISTINCT recording_id, sample_no, seconds_elapsed, [qx, qy, qz, qw] AS q
    FROM orientation_log
    WHERE isfinite(seconds_elapsed) AND isfinite(qx + qy + qz + qw)
      AND abs(sqrt(qx * qx + qy * qy + qz * qz + qw * qw) - 1) <= 0.01
), pairs AS (
    SELECT recording_id, q, lag(q) OVER w AS p, seconds_elapsed - lag(seconds_elapsed) OVER w AS rise
    FROM valid WINDOW w AS (PARTITION BY recording_id ORDER BY sample_no)
), angles AS (
    SELECT *, CASE WHEN p = q OR p = list_transform(q, lambda v: -v) THEN 0
                   WHEN p IS NOT NULL THEN 2 * acos(abs(list_cosine_similarity(p, q))) END AS angle
    FROM pairs
)
SELECT recording_id, count(*) AS samples, coalesce(sum(angle), 0) AS total_turn,
    max(angle / rise) FILTER (rise > 0) AS peak_rate
FROM angles
GROUP BY recording_id

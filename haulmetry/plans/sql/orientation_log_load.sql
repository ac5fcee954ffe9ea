SELECT DISTINCT *,
    CASE WHEN logged_at IS NULL
           OR len(list_filter([seconds_elapsed, qz, qy, qx, qw, roll, pitch, yaw], lambda v: isfinite(v))) < 8 THEN 'incomplete'
         WHEN abs(sqrt(qx * qx + qy * qy + qz * qz + qw * qw) - 1) > 0.01 THEN 'not_unit'
         ELSE 'loaded' END AS status
FROM orientation_log

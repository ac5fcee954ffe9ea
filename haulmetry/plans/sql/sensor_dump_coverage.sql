SELECT device_id, count(*) AS dumps, count(*) FILTER (field_count = 0) AS empty_dumps,
    count(x + y + z) AS full_accelerometer, count(gyro_x + gyro_y + gyro_z) AS full_gyroscope,
    count(azimuth + pitch + roll) AS full_orientation, max(captured_at) FILTER (field_count > 0) AS last_good_at
FROM (SELECT DISTINCT * FROM dump_values WHERE device_id IS NOT NULL)
GROUP BY device_id

SELECT device_id, date_trunc('minute', broker_ts) AS minute_start, count(*) AS messages,
    avg(sqrt(x * x + y * y + z * z)) AS avg_accel, max(sqrt(x * x + y * y + z * z)) AS max_accel,
    avg(sqrt(gyro_x * gyro_x + gyro_y * gyro_y + gyro_z * gyro_z)) AS avg_gyro,
    CASE WHEN sqrt(avg(sin(radians(azimuth))) ** 2 + avg(cos(radians(azimuth))) ** 2) >= 1e-6
         THEN round((degrees(atan2(avg(sin(radians(azimuth))), avg(cos(radians(azimuth))))) + 360) % 360, 3) % 360
    END AS heading
FROM phone_topic_load
WHERE device_id IS NOT NULL
GROUP BY 1, 2

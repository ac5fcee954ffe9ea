SELECT log_partition, log_offset, device_id, broker_ts, gyro_x, gyro_y, gyro_z
FROM phone_topic_load
WHERE gyro_x IS NOT NULL AND gyro_y IS NOT NULL AND gyro_z IS NOT NULL

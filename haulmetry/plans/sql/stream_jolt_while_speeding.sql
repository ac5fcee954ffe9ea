SELECT p.log_partition AS phone_partition, p.log_offset AS phone_offset, m.log_partition, m.log_offset, truck_id,
    p.broker_ts AS jolt_ts, event_ts, sqrt(x * x + y * y + z * z) AS accel, engine_speed
FROM phone_topic_load p JOIN punctual_messages m USING (truck_id)
WHERE accel > 15 AND finite_speed > 80 AND abs(epoch_us(event_ts) - epoch_us(p.broker_ts)) <= 5000000

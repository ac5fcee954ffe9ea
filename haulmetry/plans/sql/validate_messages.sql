SELECT log_partition, log_offset, truck_id, event_ts,
    CASE WHEN corrupt THEN 'corrupt'
         WHEN truck_id IS NULL THEN 'no_truck'
         WHEN event_ts IS NULL THEN 'no_time'
         WHEN event_ts > broker_ts + INTERVAL 10 MINUTE OR event_ts < broker_ts - INTERVAL 168 HOUR THEN 'wrong_clock'
         WHEN distance_covered IS NULL OR engine_speed IS NULL OR fuel_consumed IS NULL THEN 'missing_measure'
         WHEN NOT all_finite OR distance_covered < 0 OR engine_speed < 0 OR fuel_consumed < 0 THEN 'bad_measure'
         ELSE 'ok' END AS status
FROM decoded_messages

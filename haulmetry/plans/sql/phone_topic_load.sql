WITH texts AS (
    SELECT *, try(decode(payload)) AS body FROM phone_messages
), parsed AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END,
        ['$.x', '$.y', '$.z', '$.gyro_x', '$.gyro_y', '$.gyro_z', '$.azimuth', '$.pitch', '$.roll']) AS fields
    FROM texts
), typed AS (
    SELECT *, list_transform(fields, lambda f: CASE
        WHEN json_type(f) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(f AS DOUBLE))
        THEN try_cast(f AS DOUBLE) END) AS v
    FROM parsed
)
SELECT log_partition, log_offset, broker_ts, device_id, truck_id, v[1] AS x, v[2] AS y, v[3] AS z,
    v[4] AS gyro_x, v[5] AS gyro_y, v[6] AS gyro_z, v[7] AS azimuth, v[8] AS pitch, v[9] AS roll
FROM typed
WHERE list_count(v) > 0

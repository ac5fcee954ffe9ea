SELECT *, sum(messages) OVER (ORDER BY minute_start)::BIGINT AS total_messages
FROM (
    SELECT date_trunc('minute', broker_ts) AS minute_start, count(*) AS messages,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM truck_messages GROUP BY ALL
)

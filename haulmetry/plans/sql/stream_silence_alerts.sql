SELECT truck_id, broker_ts AS last_seen, broker_ts + INTERVAL 24 HOUR AS alert_ts
FROM (SELECT DISTINCT truck_id, broker_ts FROM truck_messages WHERE truck_id IS NOT NULL)
QUALIFY alert_ts < coalesce(lead(broker_ts) OVER (PARTITION BY truck_id ORDER BY broker_ts),
                            (SELECT max(broker_ts) FROM truck_messages))

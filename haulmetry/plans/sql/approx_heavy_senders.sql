SELECT truck_id, count(*) AS messages, sum(count(*)) OVER ()::BIGINT AS total_messages
FROM truck_messages
WHERE truck_id IS NOT NULL
GROUP BY truck_id
QUALIFY messages * 1000 >= total_messages

SELECT *, rank() OVER thrift AS place, cume_dist() OVER thrift AS fleet_share
FROM (
    SELECT truck_id, sum(km) AS km, sum(litres) AS litres, round(100 * sum(litres) / sum(km), 4) AS litres_per_100km
    FROM driven_steps GROUP BY truck_id HAVING sum(km) > 0
)
WINDOW thrift AS (ORDER BY litres_per_100km)

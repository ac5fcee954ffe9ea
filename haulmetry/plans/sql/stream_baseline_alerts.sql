WITH percentiles AS (
    SELECT truck_id, grouping(truck_id) = 1 AS is_fleet, count(*) AS n,
        list(engine_speed ORDER BY engine_speed)[(99 * count(*) + 99) // 100] AS p99
    FROM truck_history WHERE engine_speed IS NOT NULL GROUP BY ROLLUP (truck_id)
)
SELECT log_partition, log_offset, truck_id, engine_speed,
    coalesce(own.p99, (SELECT p99 FROM percentiles WHERE is_fleet)) AS usual_max,
    CASE WHEN own.p99 IS NULL THEN 'fleet' ELSE 'truck' END AS baseline
FROM decoded_messages LEFT JOIN (SELECT * FROM percentiles WHERE n >= 30) own USING (truck_id)
WHERE finite_speed > coalesce(own.p99, (SELECT p99 FROM percentiles WHERE is_fleet))

SELECT *, litres / nullif(sum(litres) OVER (), 0) AS fuel_share
FROM (
    SELECT least(floor(engine_speed / 10) * 10, 200)::INTEGER AS band, count(*) AS steps, count(DISTINCT truck_id) AS trucks,
        sum(time_elapsed / 3600) AS hours, sum(km) AS km, sum(litres) AS litres
    FROM driven_steps GROUP BY 1
)

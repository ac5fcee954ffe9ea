SELECT step_id, truck_id, km AS step_km, rate AS fuel_rate, sum(km) OVER so_far AS distance_covered,
    sum(litres) OVER so_far AS fuel_consumed, 600 - fuel_consumed AS fuel_remaining
FROM driven_steps
WINDOW so_far AS (PARTITION BY truck_id ORDER BY step_id)

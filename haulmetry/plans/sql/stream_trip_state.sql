SELECT step_id, truck_id, distance_covered, fuel_consumed, fuel_remaining
FROM running_trip_totals
QUALIFY min(fuel_remaining) OVER (PARTITION BY truck_id ORDER BY step_id) > 0

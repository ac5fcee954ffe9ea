SELECT step_id, truck_id, coalesce(h.distance_covered, 0) + t.distance_covered AS distance_covered,
    coalesce(h.fuel_consumed, 0) + t.fuel_consumed AS fuel_consumed, fuel_remaining
FROM running_trip_totals t LEFT JOIN latest_reading h USING (truck_id)

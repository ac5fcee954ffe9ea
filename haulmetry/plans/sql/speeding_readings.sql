SELECT reading_id, truck_id, reading_ts, distance_covered, engine_speed FROM truck_history WHERE engine_speed > 80

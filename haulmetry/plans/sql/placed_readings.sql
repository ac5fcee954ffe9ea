SELECT * FROM truck_history WHERE truck_id IS NOT NULL AND reading_ts IS NOT NULL

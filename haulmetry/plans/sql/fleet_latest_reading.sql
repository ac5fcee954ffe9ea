SELECT * FROM truck_history WHERE reading_id = (SELECT max(reading_id) FROM truck_history)

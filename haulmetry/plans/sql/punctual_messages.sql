SELECT * FROM decoded_messages WHERE truck_id IS NOT NULL AND abs(lag_us) <= 600000000

SELECT *, min(update_id) OVER (PARTITION BY truck_id, reading_ts) AS first_update_id
FROM reading_updates
WHERE truck_id IS NOT NULL AND reading_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY truck_id, reading_ts ORDER BY update_id DESC) = 1

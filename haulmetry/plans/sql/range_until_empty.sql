SELECT r.truck_id, kept_steps, r.km AS range_km, 600 - r.litres AS fuel_remaining, empty_step_id, step_ts AS empty_ts
FROM refuel_runs r LEFT JOIN driven_steps ON step_id = empty_step_id
WHERE run_no = 1

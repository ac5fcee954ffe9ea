-- Each pass finds, for every truck, the end of the run that follows its last discarded step.
-- The cost is a truck's steps times its runs, so this suits small datasets only.
WITH RECURSIVE runs(truck_id, run_no, after_id, empty_step_id, burnt) AS (
    SELECT truck_id, 0::BIGINT, NULL::BIGINT, min(step_id) - 1, 0::DOUBLE FROM driven_steps GROUP BY truck_id
    UNION ALL
    SELECT r.truck_id, run_no + 1, empty_step_id,
        min(step_id) FILTER (fuel_consumed - burnt >= 600), min(fuel_consumed) FILTER (fuel_consumed - burnt >= 600)
    FROM runs r JOIN running_trip_totals t ON t.truck_id = r.truck_id AND step_id > empty_step_id
    GROUP BY 1, 2, 3
), members AS (
    SELECT r.*, step_id, km, litres, step_id IS DISTINCT FROM empty_step_id AS kept
    FROM runs r JOIN driven_steps s
      ON s.truck_id = r.truck_id AND step_id > after_id AND step_id <= coalesce(empty_step_id, step_id)
)
SELECT truck_id, run_no, min(step_id) AS first_step_id, empty_step_id, count(*) FILTER (kept) AS kept_steps,
    coalesce(sum(km) FILTER (kept), 0) AS km, coalesce(sum(litres) FILTER (kept), 0) AS litres
FROM members
GROUP BY truck_id, run_no, empty_step_id

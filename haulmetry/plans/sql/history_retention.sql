SELECT * EXCLUDE (run_no), if(run_no IS NULL, 'live', 'archive') AS stored_in, run_no
FROM (
    SELECT *,
        CASE
            WHEN reading_id = max(reading_id) OVER (PARTITION BY truck_id) THEN NULL
            WHEN reading_ts < TIMESTAMPTZ '2024-02-23 00:00:00+00' THEN 1
            WHEN reading_ts < TIMESTAMPTZ '2024-02-26 00:00:00+00' THEN 2
        END AS run_no
    FROM truck_history
)

-- Every truck message with its payload rewritten token by token as strict JSON, then typed and timed.
WITH rewritten AS (
    SELECT *, array_to_string(list_transform(
        regexp_extract_all(try(decode(payload)), '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|np\.float64\([^()]*\)|[^"''n]+|.'),
        lambda token: CASE
            WHEN token LIKE '''%''' THEN '"' || replace(replace(token[2:-2], '\''', ''''), '"', '\"') || '"'
            WHEN token LIKE 'np.float64(%' THEN token[12:-2]
            ELSE token END), '') AS body
    FROM truck_messages
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM rewritten
), kinds AS (
    SELECT *, ['DOUBLE', 'BIGINT', 'UBIGINT'] AS numbers,
        [json_type(doc, '$.distance_covered'), json_type(doc, '$.engine_speed'), json_type(doc, '$.fuel_consumed')] AS kind
    FROM parsed
), typed AS (
    SELECT log_partition, log_offset, broker_ts, truck_id,
        doc ->> '$.timestamp' AS ts_text,
        CASE WHEN kind[1] IN numbers THEN (doc ->> '$.distance_covered')::DOUBLE END AS distance_covered,
        CASE WHEN kind[2] IN numbers THEN (doc ->> '$.engine_speed')::DOUBLE END AS engine_speed,
        CASE WHEN kind[3] IN numbers THEN (doc ->> '$.fuel_consumed')::DOUBLE END AS fuel_consumed,
        CASE WHEN doc IS NOT NULL THEN list_has_any(kind, ['VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'])
             WHEN payload IS NULL THEN false
             ELSE coalesce(regexp_matches(try(decode(payload)), '\S'), true) END AS corrupt
    FROM kinds
)
SELECT *,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
          AND ts_text NOT LIKE '0000%' THEN try_cast(ts_text AS TIMESTAMP)::TIMESTAMPTZ END AS event_ts,
    date_trunc('second', event_ts) AS event_second,
    epoch_us(broker_ts) - epoch_us(event_ts) AS lag_us,
    CASE WHEN isfinite(distance_covered) THEN distance_covered END AS finite_distance,
    CASE WHEN isfinite(engine_speed) THEN engine_speed END AS finite_speed,
    CASE WHEN isfinite(fuel_consumed) THEN fuel_consumed END AS finite_fuel,
    finite_distance IS NOT NULL AND finite_speed IS NOT NULL AND finite_fuel IS NOT NULL AS all_finite
FROM typed

-- Every sensor dump with its nine fields, worked out line by line.
WITH dumps AS MATERIALIZED (
    SELECT *, row_number() OVER () AS dump_no FROM sensor_dumps
), lines AS (
    SELECT dump_no, generate_subscripts(parts, 1) AS line_no, trim(unnest(parts), E' \t') AS line
    FROM (SELECT dump_no, regexp_split_to_array(dump, '\r?\n') AS parts FROM dumps)
), headed AS (
    SELECT *, CASE WHEN contains(line, 'Accelerometer Sensor:') THEN 'accel'
                   WHEN contains(line, 'Gyroscope Sensor:') THEN 'gyro'
                   WHEN contains(line, 'Orientation Sensor:') THEN 'orient' END AS sensor
    FROM lines
), entries AS (
    SELECT l.dump_no, h.sensor || ' ' || regexp_extract(l.line, '^(\w+):', 1) AS field,
        string_split(l.line, ' ')[-1] AS token,
        CASE WHEN regexp_full_match(token, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(token AS DOUBLE) END AS v
    FROM (SELECT * FROM headed WHERE sensor IS NULL) l
    ASOF JOIN (SELECT * FROM headed WHERE sensor IS NOT NULL) h ON l.dump_no = h.dump_no AND l.line_no > h.line_no
    WHERE l.line_no - h.line_no <= 4
    QUALIFY row_number() OVER (PARTITION BY l.dump_no, field ORDER BY l.line_no DESC) = 1
), found AS (
    SELECT dump_no, map(list(field), list(v)) AS m FROM entries WHERE isfinite(v) GROUP BY dump_no
)
SELECT device_id, captured_at, dump,
    m['accel x'] AS x, m['accel y'] AS y, m['accel z'] AS z,
    m['gyro x'] AS gyro_x, m['gyro y'] AS gyro_y, m['gyro z'] AS gyro_z,
    m['orient azimuth'] AS azimuth, m['orient pitch'] AS pitch, m['orient roll'] AS roll,
    list_count([x, y, z, gyro_x, gyro_y, gyro_z, azimuth, pitch, roll])::INTEGER AS field_count
FROM dumps LEFT JOIN found USING (dump_no)

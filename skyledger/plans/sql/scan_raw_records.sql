SELECT
    line_id,
    file_name,
    line ->> 'city' AS city,
    line ->> 'country' AS country,
    CASE WHEN json_type(line, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(line ->> 'latitude' AS double) END AS latitude,
    CASE WHEN json_type(line, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(line ->> 'longitude' AS double) END AS longitude,
    line ->> 'timestamp' AS timestamp,
    line ->> 'temperature_2m' AS temperature_2m,
    line ->> 'relative_humidity_2m' AS relative_humidity_2m,
    line ->> 'precipitation' AS precipitation,
    line ->> 'windspeed_10m' AS windspeed_10m,
    line ->> 'weathercode' AS weathercode,
    line ->> 'apparent_temperature' AS apparent_temperature
FROM (SELECT *, try_cast(CASE WHEN json_valid(json_text) THEN json_text END AS json) AS line FROM record_lines)
WHERE json_type(line) = 'OBJECT'

SELECT
    run_id,
    list_position,
    place ->> 'name' AS city,
    CASE WHEN json_exists(place, '$.country') THEN place ->> 'country' ELSE 'unknown' END AS country,
    try_cast(place ->> 'latitude' AS double) AS latitude,
    try_cast(place ->> 'longitude' AS double) AS longitude
FROM (SELECT *, json_extract(document, '$.results[0]') AS place FROM {{shared/payloads}} WHERE endpoint = 'geocode')
WHERE json_type(place, '$.name') = 'VARCHAR'
    AND json_type(place, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(place, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')

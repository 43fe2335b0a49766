SELECT
    run_id, list_position, hour_index, city,
    CASE WHEN strftime(try_strptime(timestamp, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = timestamp
        THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M') END AS local_time,
    utc_offset_seconds,
    local_time - to_seconds(utc_offset_seconds) AS utc_time,
    utc_time > received_at AS is_forecast,
    CASE WHEN regexp_full_match(temperature_2m, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(temperature_2m AS double)) THEN try_cast(temperature_2m AS double) END AS temperature_c
FROM {{ingest_weather}}
JOIN (
    SELECT run_id, list_position, received_at,
        CASE WHEN json_type(document, '$.utc_offset_seconds') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> 'utc_offset_seconds' AS int) END AS utc_offset_seconds
    FROM {{shared/payloads}}
    WHERE endpoint = 'weather'
) USING (run_id, list_position)
WHERE local_time IS NOT NULL

WITH headers AS (
    SELECT run_id, list_position, attempt,
        try_cast(document ->> 'latitude' AS double) AS latitude,
        try_cast(document ->> 'longitude' AS double) AS longitude,
        try_cast(document ->> 'utc_offset_seconds' AS double) AS offset_seconds
    FROM {{shared/answers}}
    WHERE endpoint = 'weather' AND list_has_all(
        ['DOUBLE', 'BIGINT', 'UBIGINT'],
        [coalesce(kind, '') FOR kind IN json_type(document, ['$.latitude', '$.longitude', '$.utc_offset_seconds'])]
    )
),
readings AS (
    SELECT latitude, longitude, received_at,
        CASE WHEN strftime(try_strptime(timestamp, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = timestamp
        THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M') END AS local_time,
        CASE WHEN regexp_full_match(temperature_2m, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(temperature_2m AS double)) THEN try_cast(temperature_2m AS double) END AS reading,
        (epoch_us(local_time) - epoch_us(received_at) - offset_seconds * 1e6) / 3600e6 AS hours_ahead
    FROM {{shared/answer_hours}}
    JOIN headers USING (run_id, list_position, attempt)
    WHERE local_time IS NOT NULL AND reading IS NOT NULL
),
actuals AS (
    SELECT latitude, longitude, local_time, first(reading ORDER BY received_at DESC, reading DESC) AS actual
    FROM readings
    WHERE hours_ahead <= 0
    GROUP BY ALL
)
SELECT
    ceil(hours_ahead)::bigint AS lead_hours, count(*) AS forecasts, avg(reading - actual) AS mean_error_c,
    avg(abs(reading - actual)) AS mean_abs_error_c, sqrt(avg(pow(reading - actual, 2))) AS rms_error_c
FROM readings
JOIN actuals USING (latitude, longitude, local_time)
WHERE hours_ahead > 0
GROUP BY ALL

-- The hours of every weather answer with status 200, as text.
SELECT * FROM (
    SELECT
        run_id, list_position, attempt, received_at,
        unnest(range(json_array_length(document, '$.hourly.time')::bigint))::int AS hour_index,
        unnest(json_extract_string(document, '$.hourly.time[*]')) AS timestamp,
        unnest(json_extract_string(document, '$.hourly.temperature_2m[*]')) AS temperature_2m,
        unnest(json_extract_string(document, '$.hourly.relative_humidity_2m[*]')) AS relative_humidity_2m,
        unnest(json_extract_string(document, '$.hourly.precipitation[*]')) AS precipitation,
        unnest(json_extract_string(document, '$.hourly.windspeed_10m[*]')) AS windspeed_10m,
        unnest(json_extract_string(document, '$.hourly.weathercode[*]')) AS weathercode,
        unnest(json_extract_string(document, '$.hourly.apparent_temperature[*]')) AS apparent_temperature
    FROM {{shared/answers}}
    WHERE endpoint = 'weather'
)
WHERE hour_index IS NOT NULL

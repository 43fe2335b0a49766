SELECT
    run_id,
    list_position,
    CASE WHEN body IS NULL THEN 'no_payload'
         WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN json_type(document, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
         WHEN len(times) = 0 THEN 'no_time'
         ELSE 'ok' END AS verdict,
    len(times) AS hours,
    len([t FOR t IN times IF strftime(try_strptime(t, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = t]) AS valid_hours
FROM (
    SELECT *, coalesce(json_extract_string(document, '$.hourly.time[*]'), []) AS times
    FROM {{shared/payloads}}
    WHERE endpoint = 'weather'
)

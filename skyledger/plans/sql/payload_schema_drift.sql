WITH bodies AS (
    SELECT received_at::date AS received_date, json_extract(document, '$.hourly') AS hourly,
        json_array_length(document, '$.hourly.time') AS hours,
        ['temperature_2m', 'relative_humidity_2m', 'precipitation', 'windspeed_10m']
            || ['weathercode', 'apparent_temperature'] AS measures
    FROM {{shared/answers}}
    WHERE endpoint = 'weather' AND hours > 0
),
cases AS (
    SELECT *, list_contains(json_keys(hourly), field_name) AS present,
        CASE WHEN json_type(hourly, '/' || field_name) = 'ARRAY'
            THEN json_array_length(hourly, '/' || field_name) END AS elements
    FROM bodies
    JOIN (SELECT DISTINCT received_date, unnest(json_keys(hourly) || measures) AS field_name FROM bodies)
        USING (received_date)
    WHERE field_name != 'time'
)
SELECT
    received_date, field_name, list_contains(measures, field_name) AS expected,
    count(*) FILTER (NOT present) AS absent_count,
    count(*) FILTER (present AND elements IS NULL) AS null_count,
    count(*) FILTER (elements < hours) AS short_count,
    count(*) FILTER (elements = hours) AS matching_count,
    count(*) FILTER (elements > hours) AS long_count
FROM cases
GROUP BY ALL

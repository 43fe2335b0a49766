SELECT
    run_id, list_position, latitude, longitude,
    'temperature_2m,relative_humidity_2m,precipitation,windspeed_10m,weathercode,apparent_temperature' AS hourly,
    strftime(start_date, '%Y-%m-%d') AS start_date, strftime(end_date, '%Y-%m-%d') AS end_date,
    'auto' AS timezone, 'iso8601' AS timeformat
FROM {{city_requests}}
JOIN {{geocode_cities}} USING (run_id, list_position)

SELECT
    run_id, list_position, hour_index, city, country, latitude, longitude, timestamp,
    temperature_2m, relative_humidity_2m, precipitation, windspeed_10m, weathercode, apparent_temperature
FROM {{city_requests}}
JOIN {{geocode_cities}} USING (run_id, list_position)
JOIN {{flatten_hourly}} USING (run_id, list_position)

SELECT DISTINCT city, timestamp,
    temperature_2m, relative_humidity_2m, precipitation, windspeed_10m, weathercode, apparent_temperature
FROM {{drop_invalid_timestamps}}

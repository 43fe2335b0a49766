SELECT
    city, country, latitude, longitude, timestamp, temperature_c, apparent_temperature_c, relative_humidity_pct,
    precipitation, windspeed_kmh, wmo_weather_code
FROM {{transform_observations}}

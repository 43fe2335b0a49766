SELECT
    batch_id, fetched_at, city, country, latitude, longitude, timestamp, temperature_2m AS temperature_c,
    relative_humidity_2m AS relative_humidity_pct, precipitation, windspeed_10m AS windspeed_kmh,
    code AS wmo_weather_code, apparent_temperature AS apparent_temperature_c
FROM {{shared/clean_records}}

SELECT
    batch_id, fetched_at, city, country, latitude, longitude, timestamp,
    sent_temperature_2m AS temperature_2m,
    sent_relative_humidity_2m AS relative_humidity_2m,
    sent_precipitation AS precipitation,
    sent_windspeed_10m AS windspeed_10m,
    sent_weathercode AS weathercode,
    sent_apparent_temperature AS apparent_temperature
FROM {{shared/clean_records}}

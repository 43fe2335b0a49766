SELECT batch_id, city, timestamp,
    temperature_2m, relative_humidity_2m, precipitation, windspeed_10m, weathercode, apparent_temperature
FROM {{shared/typed_records}}
WHERE timestamp IS NOT NULL

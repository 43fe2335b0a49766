SELECT batch_id, column_name, count(*) AS null_count
FROM {{shared/clean_records}}
UNPIVOT INCLUDE NULLS (
    reading FOR column_name IN (temperature_2m, relative_humidity_2m, windspeed_10m, weathercode, apparent_temperature)
)
WHERE reading IS NULL
GROUP BY ALL

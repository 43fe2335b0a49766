WITH raw_records AS (SELECT * FROM {{shared/fetched_records}} WHERE dry_run)
SELECT
    batch_id AS run_id, city, country, latitude, longitude, timestamp, date, hour_of_day,
    temperature_2m AS temperature_c, apparent_temperature AS apparent_temperature_c, feels_like_delta,
    relative_humidity_2m AS relative_humidity_pct, precipitation, windspeed_10m AS windspeed_kmh,
    code AS wmo_weather_code, weather_description, heat_index_category, wind_category, is_rainy_hour,
    fetched_at AS ingested_at
FROM {{shared/enriched_records}}

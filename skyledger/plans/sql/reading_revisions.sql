WITH versions AS (
    SELECT * REPLACE (wmo_weather_code::double AS wmo_weather_code) FROM {{shared/ranked_versions}}
    QUALIFY place = min(place) OVER (PARTITION BY city, timestamp, ingested_at)
)
SELECT city, timestamp, ingested_at, measure, lag(ingested_at) OVER by_load AS previous_ingested_at,
    lag(new_value) OVER by_load AS old_value, new_value
FROM versions
UNPIVOT INCLUDE NULLS (new_value FOR measure IN (
    temperature_c, apparent_temperature_c, relative_humidity_pct, precipitation, windspeed_kmh, wmo_weather_code
))
WINDOW by_load AS (PARTITION BY city, timestamp, measure ORDER BY ingested_at)
QUALIFY previous_ingested_at IS NOT NULL AND old_value IS DISTINCT FROM new_value

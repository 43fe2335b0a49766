SELECT * FROM (
    SELECT
        city, timestamp, ingested_at,
        o.heat_index_category AS old_heat_index_category,
        CASE WHEN apparent_temperature_c IS NULL THEN 'unknown' ELSE o.heat_index_category END AS heat_index_category,
        o.wind_category AS old_wind_category,
        CASE WHEN windspeed_kmh IS NULL THEN 'unknown' ELSE o.wind_category END AS wind_category
    FROM hourly_observations o
)
WHERE old_heat_index_category != heat_index_category OR old_wind_category != wind_category

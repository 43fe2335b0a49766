SELECT city, timestamp, ingested_at AS fetched_at, temperature_c, apparent_temperature_c, windspeed_kmh,
    count(*) OVER (PARTITION BY city) AS records_seen
FROM {{transform_observations}}
WHERE temperature_c IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city
    ORDER BY timestamp DESC, ingested_at DESC, temperature_c DESC, apparent_temperature_c DESC, windspeed_kmh DESC
) = 1

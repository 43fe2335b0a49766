-- Stored rows numbered within their city-hour, the version that counts first.
SELECT *, row_number() OVER (
    PARTITION BY city, timestamp
    ORDER BY ingested_at DESC, country DESC, latitude DESC, longitude DESC, temperature_c DESC,
        apparent_temperature_c DESC, feels_like_delta DESC, relative_humidity_pct DESC, precipitation DESC,
        windspeed_kmh DESC, wmo_weather_code DESC, weather_description DESC, heat_index_category DESC,
        wind_category DESC, is_rainy_hour DESC
) AS place
FROM hourly_observations

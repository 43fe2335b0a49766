SELECT wmo_weather_code, weather_description, count(*) AS row_count, count(DISTINCT city) AS cities
FROM {{transform_observations}}
GROUP BY ALL

SELECT
    city, date, count(*) AS row_count, avg(temperature_c) AS avg_temp_c, min(temperature_c) AS min_temp_c,
    max(temperature_c) AS max_temp_c, avg(apparent_temperature_c) AS avg_feels_like_c,
    avg(relative_humidity_pct) AS avg_humidity_pct, sum(precipitation) AS total_precipitation_mm,
    count(*) FILTER (is_rainy_hour) AS rainy_hours, avg(windspeed_kmh) AS avg_windspeed_kmh
FROM {{transform_observations}}
GROUP BY ALL

SELECT
    city, date, count(*) AS hours, avg(temperature_c) AS avg_temp_c, min(temperature_c) AS min_temp_c,
    max(temperature_c) AS max_temp_c, sum(precipitation) AS total_precipitation_mm,
    count(*) FILTER (is_rainy_hour) AS rainy_hours, max(ingested_at) >= TIMESTAMP '2024-01-29' AS refreshed
FROM {{shared/hours}}
GROUP BY ALL

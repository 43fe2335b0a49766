SELECT
    city,
    date,
    round((sum(temperature_c::decimal(24, 9)) * 100)::double / nullif(count(temperature_c), 0)) / 100 AS avg_temp_c,
    round(min(temperature_c)::decimal(24, 9), 2)::double AS min_temp_c,
    round(max(temperature_c)::decimal(24, 9), 2)::double AS max_temp_c,
    round((sum(apparent_temperature_c::decimal(24, 9)) * 100)::double / nullif(count(apparent_temperature_c), 0)) / 100
        AS avg_feels_like_c,
    round((sum(relative_humidity_pct::decimal(24, 9)) * 10)::double / nullif(count(relative_humidity_pct), 0)) / 10
        AS avg_humidity_pct,
    round(sum(precipitation::decimal(24, 9)), 2)::double AS total_precipitation_mm,
    count(*) FILTER (is_rainy_hour) AS rainy_hours,
    round((sum(windspeed_kmh::decimal(24, 9)) * 10)::double / nullif(count(windspeed_kmh), 0)) / 10 AS avg_windspeed_kmh
FROM {{recent_days}}
GROUP BY ALL

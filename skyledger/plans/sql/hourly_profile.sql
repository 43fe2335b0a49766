SELECT
    city,
    hour_of_day,
    round((sum(temperature_c::decimal(24, 9)) * 100)::double / nullif(count(temperature_c), 0)) / 100 AS avg_temp_c,
    round((sum(relative_humidity_pct::decimal(24, 9)) * 10)::double / nullif(count(relative_humidity_pct), 0)) / 10
        AS avg_humidity_pct,
    round((sum(windspeed_kmh::decimal(24, 9)) * 10)::double / nullif(count(windspeed_kmh), 0)) / 10 AS avg_windspeed_kmh
FROM hourly_observations
GROUP BY ALL

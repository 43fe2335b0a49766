SELECT
    city,
    round(sum(precipitation::decimal(24, 9)), 2)::double AS total_rain_mm,
    count(*) FILTER (is_rainy_hour) AS rainy_hours,
    count(*) AS total_hours,
    round(1000 * rainy_hours / total_hours) / 10 AS rainy_hour_pct
FROM hourly_observations
GROUP BY city

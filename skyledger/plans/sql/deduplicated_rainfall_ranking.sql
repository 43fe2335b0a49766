SELECT
    city, kept.total_hours, kept.rainy_hours, kept.total_rain_mm,
    rank() OVER (ORDER BY kept.total_rain_mm DESC) AS rain_rank,
    everything.total_hours AS stored_hours, everything.total_rain_mm AS stored_rain_mm,
    rank() OVER (ORDER BY everything.total_rain_mm DESC) AS stored_rank
FROM (
    SELECT city, count(*) AS total_hours, count(*) FILTER (is_rainy_hour) AS rainy_hours,
        round(sum(precipitation::decimal(24, 9)), 2)::double AS total_rain_mm
    FROM {{shared/hours}}
    GROUP BY city
) kept
JOIN {{rainfall_ranking}} everything USING (city)

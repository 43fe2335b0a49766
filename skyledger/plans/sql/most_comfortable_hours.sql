SELECT
    city,
    (row_number() OVER (PARTITION BY city ORDER BY pleasant_share DESC, observed_hours DESC, hour_of_day))::int
        AS hour_rank,
    hour_of_day, observed_hours, pleasant_hours, pleasant_share
FROM (
    SELECT city, hour_of_day, count(*) AS observed_hours,
        count(*) FILTER (apparent_temperature_c >= 10 AND apparent_temperature_c < 27 AND NOT is_rainy_hour)
            AS pleasant_hours,
        pleasant_hours / observed_hours AS pleasant_share
    FROM {{shared/hours}}
    WHERE apparent_temperature_c IS NOT NULL
    GROUP BY city, hour_of_day
)
QUALIFY hour_rank <= 3

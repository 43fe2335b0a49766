SELECT
    CASE grouping(country, month_start) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' WHEN 2 THEN 'month'
        ELSE 'total' END AS grouping_level,
    country, month_start, count(DISTINCT city) AS cities, count(*) AS hours, avg(temperature_c) AS avg_temp_c,
    max(apparent_temperature_c) AS max_apparent_c, count(*) FILTER (is_rainy_hour) AS rainy_hours
FROM (
    SELECT * REPLACE (coalesce(country, 'unknown') AS country), date_trunc('month', date)::date AS month_start
    FROM {{shared/hours}}
)
GROUP BY CUBE (country, month_start)

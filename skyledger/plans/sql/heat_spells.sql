SELECT
    city, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS hours,
    count(*) FILTER (apparent_temperature_c >= 54) AS extreme_hours, max(apparent_temperature_c) AS peak_apparent_c,
    first(timestamp ORDER BY apparent_temperature_c DESC, timestamp) AS peak_time
FROM (
    SELECT *, timestamp - to_hours(row_number() OVER (PARTITION BY city ORDER BY timestamp)) AS stretch
    FROM {{shared/hours}}
    WHERE apparent_temperature_c >= 41
)
GROUP BY city, stretch

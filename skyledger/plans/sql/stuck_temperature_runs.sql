SELECT city, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS hours, temperature_c
FROM (
    SELECT *, timestamp - to_hours(row_number() OVER (PARTITION BY city, temperature_c ORDER BY timestamp)) AS stretch
    FROM {{shared/hours}}
    WHERE temperature_c IS NOT NULL
)
GROUP BY city, temperature_c, stretch
HAVING count(*) >= 6

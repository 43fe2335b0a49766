WITH steps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY city ORDER BY timestamp) AS step
    FROM {{transform_observations}}
    WHERE apparent_temperature_c >= 41
)
SELECT city, min(timestamp) AS start_time, max(timestamp) AS end_time, count(DISTINCT timestamp) AS dangerous_hours,
    max(apparent_temperature_c) AS peak_apparent_c, min(ingested_at) AS first_fetched_at
FROM (
    SELECT *, count(*) FILTER (step >= INTERVAL 24 HOUR) OVER (PARTITION BY city ORDER BY timestamp) AS wave FROM steps
)
GROUP BY city, wave

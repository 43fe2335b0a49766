WITH steps AS (
    SELECT *, date_diff('hour', lag(timestamp) OVER (PARTITION BY city ORDER BY timestamp), timestamp) AS step
    FROM {{shared/hours}}
    WHERE precipitation > 0
),
showers AS (
    SELECT city, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS rainy_hours,
        sum(precipitation) AS total_rain_mm, max(precipitation) AS peak_mm
    FROM (SELECT *, count(*) FILTER (step > 6) OVER (PARTITION BY city ORDER BY timestamp) AS stretch FROM steps)
    GROUP BY city, stretch
)
SELECT *,
    date_diff('hour', lag(end_time) OVER (PARTITION BY city ORDER BY start_time), start_time) AS hours_since_previous
FROM showers

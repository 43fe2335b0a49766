SELECT city, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS hours,
    count(*) FILTER (rain > 0) AS rainy_hours, sum(rain) AS total_rain_mm
FROM (
    SELECT city, first(precipitation ORDER BY ingested_at DESC, precipitation DESC) AS rain,
        time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{transform_observations}}
    GROUP BY city, timestamp
)
GROUP BY ALL

SELECT * FROM (
    SELECT city, window_hours, round(sum(precipitation) OVER trailing_hours, 6) AS max_rain_mm,
        timestamp AS window_end, count(*) OVER trailing_hours AS hours_present
    FROM (SELECT *, unnest([3, 24, 72]) AS window_hours FROM {{shared/hours}})
    WINDOW trailing_hours AS (
        PARTITION BY city, window_hours ORDER BY timestamp
        RANGE BETWEEN to_hours(window_hours - 1) PRECEDING AND CURRENT ROW
    )
)
QUALIFY row_number() OVER (PARTITION BY city, window_hours ORDER BY max_rain_mm DESC, window_end) = 1

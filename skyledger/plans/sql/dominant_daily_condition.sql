WITH kinds AS (
    SELECT city, date, weather_description AS words, count(*) AS n, max(wmo_weather_code) AS code,
        words != 'unknown' AS competes
    FROM {{shared/hours}}
    GROUP BY city, date, weather_description
)
SELECT
    city, date, sum(n)::bigint AS hours,
    coalesce(first(words ORDER BY n DESC, code DESC) FILTER (competes), 'unknown') AS dominant_description,
    coalesce(max(n) FILTER (competes), 0) AS dominant_hours,
    coalesce(max(code) FILTER (competes), -1) AS severest_code,
    coalesce(first(words ORDER BY code DESC) FILTER (competes), 'unknown') AS severest_description
FROM kinds
GROUP BY ALL

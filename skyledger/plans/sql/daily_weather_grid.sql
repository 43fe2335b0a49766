WITH used AS (
    SELECT * FROM hourly_observations
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude, timestamp
        ORDER BY ingested_at DESC, city DESC, country DESC, temperature_c DESC, apparent_temperature_c DESC,
            feels_like_delta DESC, relative_humidity_pct DESC, precipitation DESC
    ) = 1 AND temperature_c BETWEEN -90 AND 60 AND precipitation >= 0
),
weights AS (
    SELECT
        latitude, longitude, y, x,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(y - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(y)) * pow(sin(radians(x - longitude) / 2), 2)
        ))) AS km,
        1 / pow(greatest(km, 1), 2) AS weight
    FROM (
        SELECT latitude, longitude, y, unnest(range(-1439, 1440, 2)) / 8 AS x
        FROM (SELECT DISTINCT latitude, longitude FROM used)
        JOIN (SELECT range / 8 AS y FROM range(-719, 720, 2)) ON abs(y - latitude) < 0.5
    )
    WHERE km <= 50
),
near AS (SELECT * FROM used JOIN weights USING (latitude, longitude))
SELECT
    y AS latitude, x AS longitude, date, count(*) AS hours, any_value(sites) AS sites,
    avg(heat) AS avg_temp_c, sum(rain) AS total_precipitation_mm
FROM (
    SELECT y, x, date, sum(weight * temperature_c) / sum(weight) AS heat, sum(weight * precipitation) / sum(weight) AS rain
    FROM near
    GROUP BY y, x, date, timestamp
)
JOIN (SELECT y, x, date, count(DISTINCT (latitude, longitude)) AS sites FROM near GROUP BY ALL) USING (y, x, date)
GROUP BY y, x, date

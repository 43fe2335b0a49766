WITH readings AS (
    SELECT latitude, longitude, timestamp,
        first(temperature_c ORDER BY ingested_at DESC, temperature_c DESC) AS temperature_c
    FROM hourly_observations
    WHERE temperature_c IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, count(*) AS neighbours, median(b.temperature_c) AS neighbour_median_c,
    round(a.temperature_c - neighbour_median_c, 6) AS deviation_c
FROM readings a
JOIN {{shared/site_pairs}} p USING (latitude, longitude)
JOIN readings b ON b.latitude = other_latitude AND b.longitude = other_longitude AND b.timestamp = a.timestamp
WHERE km <= 50 AND (a.latitude, a.longitude) != (b.latitude, b.longitude)
GROUP BY a.latitude, a.longitude, a.timestamp, a.temperature_c
HAVING neighbours >= 2 AND abs(deviation_c) > 8

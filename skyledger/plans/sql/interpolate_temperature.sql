WITH observed AS (SELECT city, timestamp, temperature_c FROM {{shared/hours}} WHERE temperature_c IS NOT NULL),
grid AS (
    SELECT city, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS timestamp
    FROM hourly_observations
    GROUP BY city
),
placed AS (
    SELECT g.*, a.temperature_c AS from_c, b.temperature_c AS to_c,
        date_diff('hour', a.timestamp, g.timestamp) AS elapsed, date_diff('hour', a.timestamp, b.timestamp) AS span
    FROM grid g
    ASOF LEFT JOIN observed a ON a.city = g.city AND a.timestamp <= g.timestamp
    ASOF LEFT JOIN observed b ON b.city = g.city AND b.timestamp >= g.timestamp
)
SELECT city, timestamp,
    CASE WHEN span = 0 THEN from_c WHEN span - 1 <= 6 THEN from_c + (to_c - from_c) * elapsed / span END
        AS temperature_c,
    CASE WHEN span = 0 THEN 'observed' WHEN span - 1 <= 6 THEN 'interpolated' ELSE 'missing' END AS origin
FROM placed

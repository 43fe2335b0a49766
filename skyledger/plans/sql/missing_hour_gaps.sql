SELECT city, earlier + INTERVAL 1 HOUR AS gap_start, timestamp - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', earlier, timestamp) - 1 AS missing_hours
FROM (SELECT *, lag(timestamp) OVER (PARTITION BY city ORDER BY timestamp) AS earlier FROM hourly_observations)
WHERE missing_hours > 0

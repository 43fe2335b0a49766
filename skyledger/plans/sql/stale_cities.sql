SELECT city, max(timestamp) AS last_timestamp, max(ingested_at) AS last_ingested_at,
    (DATE '2024-01-30' - (last_timestamp + INTERVAL 1 HOUR)::date)::int AS days_behind,
    days_behind > 7 AS needs_backfill
FROM hourly_observations
GROUP BY city
HAVING last_timestamp < TIMESTAMP '2024-01-29 23:00:00'

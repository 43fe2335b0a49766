SELECT
    ingested_at, count(*) AS row_count, count(DISTINCT city) AS cities,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
    count(DISTINCT (city, timestamp)) FILTER (ingested_at = first_load) AS new_keys,
    count(DISTINCT (city, timestamp)) FILTER (ingested_at > first_load) AS reloaded_keys,
    count(*) - count(DISTINCT (city, timestamp)) AS repeated_rows
FROM (SELECT *, min(ingested_at) OVER (PARTITION BY city, timestamp) AS first_load FROM hourly_observations)
GROUP BY ALL

SELECT ingested_at, city, count(*) AS row_count, count(DISTINCT timestamp) AS distinct_hours,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM {{transform_observations}}
GROUP BY ALL

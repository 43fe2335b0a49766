SELECT
    city,
    date,
    coalesce(fetched_at > coalesce(stored_at, '-infinity'), false) AS reloaded,
    coalesce(stored_rows, 0) AS rows_before,
    CASE WHEN reloaded THEN fetched_rows ELSE stored_rows END AS rows_after,
    CASE WHEN reloaded THEN fetched_at ELSE stored_at END AS last_ingested_at
FROM (SELECT city, date, count(*) AS stored_rows, max(ingested_at) AS stored_at FROM hourly_observations GROUP BY ALL)
FULL JOIN (
    SELECT city, date, ingested_at AS fetched_at, count(*) AS fetched_rows
    FROM {{transform_observations}}
    GROUP BY city, date, ingested_at
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY city, date)
) USING (city, date)

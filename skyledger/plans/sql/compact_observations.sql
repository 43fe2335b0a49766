SELECT
    date, settled, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
    min(ingested_at) FILTER (stays) AS oldest_ingested_at, sum(precipitation) FILTER (stays) AS total_precipitation_mm
FROM (
    SELECT *, date < DATE '2024-01-30' - 7 AS settled, place = 1 OR NOT settled AS stays
    FROM {{shared/ranked_versions}}
)
GROUP BY ALL

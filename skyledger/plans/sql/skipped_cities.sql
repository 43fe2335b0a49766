WITH requests AS (
    SELECT run_id, list_position, city_query, started_at, dry_run, city, coalesce(fetched, false) AS fetched
    FROM {{city_requests}}
    JOIN fetch_runs USING (run_id)
    LEFT JOIN {{geocode_cities}} USING (run_id, list_position)
    LEFT JOIN (SELECT DISTINCT run_id, list_position, true AS fetched FROM {{ingest_weather}})
        USING (run_id, list_position)
)
SELECT
    run_id, list_position, city_query,
    CASE WHEN city IS NULL THEN 'geocode' ELSE 'weather' END AS failed_stage,
    (
        SELECT min(later.started_at) FROM requests later
        WHERE later.fetched AND NOT later.dry_run
            AND later.city_query = skipped.city_query AND later.started_at > skipped.started_at
    ) AS recovered_at
FROM requests skipped
WHERE NOT fetched

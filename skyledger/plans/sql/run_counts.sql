WITH raw_records AS {{shared/fetched_records}},
counts AS (
    SELECT
        run_id, started_at, dry_run, cities_requested,
        coalesce(cities_fetched, 0) AS cities_fetched,
        coalesce(raw_rows, 0) AS fetched_rows,
        coalesce(kept_rows, 0) AS transformed_rows,
        CASE WHEN dry_run THEN 0 ELSE transformed_rows END AS loaded_rows
    FROM fetch_runs
    JOIN (SELECT run_id, count(*) AS cities_requested FROM {{city_requests}} GROUP BY ALL) USING (run_id)
    LEFT JOIN (SELECT run_id, count(DISTINCT list_position) AS cities_fetched FROM raw_records GROUP BY ALL)
        USING (run_id)
    LEFT JOIN {{invalid_timestamp_count}} ON batch_id = run_id
)
SELECT
    * EXCLUDE (started_at, dry_run),
    CASE WHEN fetched_rows = 0 THEN 'aborted' WHEN dry_run THEN 'previewed'
         WHEN transformed_rows = 0 THEN 'empty' ELSE 'loaded' END AS outcome,
    (fetched_rows = 0)::int AS exit_code,
    (sum(loaded_rows) OVER (ORDER BY started_at, run_id))::bigint AS table_rows
FROM counts

WITH raw_records AS (
    SELECT run_id AS batch_id, received_at AS fetched_at, *
    FROM {{shared/answer_hours}}
    JOIN {{geocode_cities}} USING (run_id, list_position)
    WHERE run_id IN (SELECT run_id FROM fetch_runs WHERE NOT dry_run)
)
SELECT * FROM {{transform_observations}}

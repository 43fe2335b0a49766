-- The runs' fetched hours in the shape of raw_records, each run being a batch.
SELECT run_id AS batch_id, started_at AS fetched_at, dry_run, i.*
FROM {{ingest_weather}} i
JOIN fetch_runs USING (run_id)

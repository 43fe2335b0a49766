WITH raw_records AS (SELECT * FROM {{shared/fetched_records}} WHERE NOT dry_run)
SELECT * FROM {{transform_observations}}

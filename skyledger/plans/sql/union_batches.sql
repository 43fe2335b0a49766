SELECT * EXCLUDE (batch_id, fetched_at) FROM raw_records
UNION ALL
SELECT * EXCLUDE (line_id, file_name) FROM {{scan_raw_records}}

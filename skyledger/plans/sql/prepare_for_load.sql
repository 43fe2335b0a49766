SELECT line_id, timestamp, date, is_rainy_hour, ingested_at FROM {{load_preview_files}}

SELECT batch_id, city, timestamp, fetched_at AS ingested_at FROM {{shared/clean_records}}

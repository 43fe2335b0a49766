SELECT batch_id, city, timestamp, sent_weathercode, code AS weathercode
FROM {{shared/enriched_records}}

SELECT batch_id, city, timestamp, sent_precipitation, precipitation
FROM {{shared/enriched_records}}

SELECT batch_id, city, timestamp, precipitation, is_rainy_hour
FROM {{shared/enriched_records}}

SELECT batch_id, city, timestamp, apparent_temperature, heat_index_category
FROM {{shared/enriched_records}}

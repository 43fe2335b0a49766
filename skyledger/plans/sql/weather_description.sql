SELECT batch_id, city, timestamp, code AS weathercode, weather_description
FROM {{shared/enriched_records}}

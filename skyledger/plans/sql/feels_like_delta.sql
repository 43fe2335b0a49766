SELECT batch_id, city, timestamp, temperature_2m, apparent_temperature, feels_like_delta
FROM {{shared/enriched_records}}

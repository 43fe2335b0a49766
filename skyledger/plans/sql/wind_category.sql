SELECT batch_id, city, timestamp, windspeed_10m, wind_category
FROM {{shared/enriched_records}}

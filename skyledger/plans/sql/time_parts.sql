SELECT batch_id, city, timestamp, date, hour_of_day
FROM {{shared/enriched_records}}

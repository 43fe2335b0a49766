SELECT batch_id, city, timestamp, sent_timestamp FROM {{shared/typed_records}}

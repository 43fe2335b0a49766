SELECT batch_id, count(*) AS raw_rows, count(timestamp) AS kept_rows,
    count(*) FILTER (timestamp IS NULL) AS invalid_rows
FROM {{shared/typed_records}}
GROUP BY ALL

SELECT batch_id, city, sent_timestamp AS timestamp, reasons
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN timestamp IS NULL THEN 'time' END,
        CASE WHEN temperature_2m < -90 OR temperature_2m > 60 THEN 'temperature' END,
        CASE WHEN relative_humidity_2m < 0 OR relative_humidity_2m > 100 THEN 'humidity' END,
        CASE WHEN precipitation < 0 THEN 'precipitation' END,
        CASE WHEN windspeed_10m < 0 THEN 'wind' END) AS reasons
    FROM {{shared/typed_records}}
)
WHERE reasons != ''

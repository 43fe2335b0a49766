WITH raw_records AS (
    SELECT struct_pack(run_id, list_position) AS batch_id, NULL AS fetched_at, * FROM {{ingest_weather}}
),
counts AS (
    SELECT
        batch_id.run_id, batch_id.list_position, count(*) AS fetched, count(timestamp) AS kept,
        count(COLUMNS('^(temperature_2m|relative_humidity_2m|windspeed_10m|weathercode|apparent_temperature)$'))
            FILTER (timestamp IS NOT NULL)
    FROM {{shared/typed_records}}
    GROUP BY ALL
)
SELECT
    run_id, list_position, city_query, city,
    CASE WHEN geocoded IS NULL THEN 'geocode_failed'
         WHEN city IS NULL THEN 'not_resolved'
         ELSE coalesce(verdict, 'no_payload') END AS outcome,
    coalesce(fetched, 0) AS fetched_rows,
    coalesce(fetched - kept, 0) AS dropped_rows,
    coalesce(kept - temperature_2m, 0) AS null_temperature,
    coalesce(kept - relative_humidity_2m, 0) AS null_humidity,
    coalesce(kept - windspeed_10m, 0) AS null_windspeed,
    coalesce(kept - weathercode, 0) AS null_weathercode,
    coalesce(kept - apparent_temperature, 0) AS null_apparent_temperature
FROM {{city_requests}}
LEFT JOIN (
    SELECT run_id, list_position, true AS geocoded FROM {{shared/endings}} WHERE endpoint = 'geocode' AND outcome = 'ok'
) USING (run_id, list_position)
LEFT JOIN {{geocode_cities}} USING (run_id, list_position)
LEFT JOIN {{parse_hourly_payloads}} USING (run_id, list_position)
LEFT JOIN counts USING (run_id, list_position)

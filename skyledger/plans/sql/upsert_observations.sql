SELECT * EXCLUDE (is_stored),
    CASE WHEN is_stored THEN 'kept'
         WHEN count(*) OVER (PARTITION BY city, timestamp) = 2 THEN 'updated'
         ELSE 'inserted' END AS merge_action
FROM (
    SELECT *, true AS is_stored FROM {{shared/hours}}
    UNION ALL
    SELECT *, false FROM {{stream_upsert_observations}}
)
QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY ingested_at DESC, is_stored DESC) = 1

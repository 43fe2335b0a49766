-- The typed raw records that cleaning keeps.
SELECT * REPLACE (coalesce(precipitation, 0) AS precipitation),
    coalesce(try_cast(trunc(weathercode) AS bigint), -1) AS code
FROM {{shared/typed_records}}
WHERE timestamp IS NOT NULL

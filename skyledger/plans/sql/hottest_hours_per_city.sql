SELECT
    city, (row_number() OVER (PARTITION BY city ORDER BY apparent_temperature_c DESC, timestamp))::int AS heat_rank,
    timestamp, temperature_c, apparent_temperature_c, relative_humidity_pct, heat_index_category
FROM {{shared/hours}}
WHERE apparent_temperature_c IS NOT NULL
QUALIFY heat_rank <= 20

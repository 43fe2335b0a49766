SELECT city, timestamp, temperature_c, apparent_temperature_c, feels_like_delta, heat_index_category,
    relative_humidity_pct
FROM hourly_observations
ORDER BY 4 DESC NULLS LAST, 1, 2, 3 NULLS FIRST, 5 NULLS FIRST, 6, 7 NULLS FIRST
LIMIT 20

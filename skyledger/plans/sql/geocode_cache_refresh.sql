WITH cache AS (
    SELECT city_query, city, country, latitude, longitude, cached_at, false AS is_new FROM {{shared/cache_entries}}
    UNION ALL
    SELECT city_query, city, country, latitude, longitude, started_at, true
    FROM {{city_requests}}
    JOIN {{geocode_cities}} USING (run_id, list_position)
    JOIN fetch_runs USING (run_id)
    WHERE city_query NOT IN (SELECT city_query FROM known_cities)
    QUALIFY row_number() OVER (PARTITION BY city_query ORDER BY started_at, run_id, list_position) = 1
)
SELECT cache.*, count(run_id) AS requests
FROM cache
LEFT JOIN {{city_requests}} USING (city_query)
GROUP BY ALL

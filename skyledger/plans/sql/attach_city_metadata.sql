SELECT run_id, list_position, city_query, city, country, latitude, longitude, received_at, body
FROM {{city_requests}}
JOIN {{geocode_cities}} USING (run_id, list_position)
JOIN {{shared/endings}} USING (run_id, list_position)
WHERE endpoint = 'weather' AND body IS NOT NULL

-- Every recorded attempt at either service, once.
SELECT 'geocode' AS endpoint, * FROM geocode_responses
UNION
SELECT 'weather' AS endpoint, * FROM weather_responses

SELECT city, weather_description, hours, round(1000 * hours / city_rows) / 10 AS pct
FROM (SELECT city, weather_description, count(*) AS hours FROM hourly_observations GROUP BY ALL)
JOIN (SELECT city, count(*) AS city_rows FROM hourly_observations GROUP BY ALL) USING (city)

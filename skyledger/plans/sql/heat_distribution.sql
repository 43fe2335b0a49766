SELECT city, heat_index_category, hour_count, round(1000 * hour_count / city_rows) / 10 AS pct_of_hours
FROM (SELECT city, heat_index_category, count(*) AS hour_count FROM hourly_observations GROUP BY ALL)
JOIN (SELECT city, count(*) AS city_rows FROM hourly_observations GROUP BY ALL) USING (city)

SELECT city, timestamp, count(*) AS row_count FROM hourly_observations GROUP BY ALL HAVING row_count > 1

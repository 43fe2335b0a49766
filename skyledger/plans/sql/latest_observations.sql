SELECT h.*, copies
FROM {{shared/hours}} h
JOIN (SELECT city, timestamp, count(*) AS copies FROM hourly_observations GROUP BY ALL) USING (city, timestamp)

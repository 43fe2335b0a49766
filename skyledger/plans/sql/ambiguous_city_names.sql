WITH named AS (SELECT DISTINCT city, latitude, longitude FROM hourly_observations),
spans AS (
    SELECT a.city, max(km) AS max_distance_km
    FROM named a
    JOIN {{shared/site_pairs}} p USING (latitude, longitude)
    JOIN named b ON b.city = a.city AND b.latitude = other_latitude AND b.longitude = other_longitude
    GROUP BY ALL
)
SELECT
    city, count(DISTINCT (latitude, longitude)) AS sites, count(DISTINCT country) AS countries, max_distance_km,
    count(*) AS row_count, count(DISTINCT timestamp) FILTER (sites_then > 1) AS clashing_hours
FROM hourly_observations
JOIN spans USING (city)
JOIN (SELECT city, timestamp, count(DISTINCT (latitude, longitude)) AS sites_then FROM hourly_observations GROUP BY ALL)
    USING (city, timestamp)
GROUP BY ALL
HAVING sites > 1

-- Every two sites, a site with itself too, and the distance between them.
WITH sites AS (SELECT latitude, longitude, min(city) AS city FROM hourly_observations GROUP BY ALL)
SELECT
    a.latitude, a.longitude, b.latitude AS other_latitude, b.longitude AS other_longitude, b.city AS other_city,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS km
FROM sites a, sites b

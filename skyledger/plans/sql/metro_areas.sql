WITH RECURSIVE links AS (SELECT * FROM {{shared/site_pairs}} WHERE km <= 20),
reached AS (
    SELECT latitude, longitude, other_latitude, other_longitude FROM links
    UNION
    SELECT r.latitude, r.longitude, l.other_latitude, l.other_longitude
    FROM reached r JOIN links l ON l.latitude = r.other_latitude AND l.longitude = r.other_longitude
)
SELECT
    r.latitude, r.longitude, min(other_latitude) AS area_latitude,
    first(other_longitude ORDER BY other_latitude, other_longitude) AS area_longitude,
    count(DISTINCT (other_latitude, other_longitude)) AS area_sites, count(DISTINCT city) AS area_cities
FROM reached r
JOIN (SELECT DISTINCT city, latitude, longitude FROM hourly_observations) n
    ON n.latitude = other_latitude AND n.longitude = other_longitude
GROUP BY ALL

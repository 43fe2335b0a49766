-- The newest entry of the geocoding cache for each name.
SELECT * FROM known_cities
QUALIFY row_number() OVER (
    PARTITION BY city_query ORDER BY cached_at DESC, city DESC, country DESC, latitude DESC, longitude DESC
) = 1

-- The newest version of each stored city-hour.
SELECT * EXCLUDE (place) FROM {{shared/ranked_versions}} WHERE place = 1

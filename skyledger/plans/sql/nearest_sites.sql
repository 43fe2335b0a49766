SELECT
    latitude, longitude,
    (row_number() OVER (PARTITION BY latitude, longitude ORDER BY round(km, 6), other_latitude, other_longitude))::int
        AS neighbour_rank,
    other_latitude AS neighbour_latitude, other_longitude AS neighbour_longitude, other_city AS neighbour_city,
    km AS distance_km
FROM {{shared/site_pairs}}
WHERE (latitude, longitude) != (other_latitude, other_longitude)
QUALIFY neighbour_rank <= 3

WITH judged AS (
    SELECT h.*, list_filter([
        if(h.temperature_c NOT BETWEEN -90 AND 60, 'temperature', NULL),
        if(relative_humidity_pct NOT BETWEEN 0 AND 100, 'humidity', NULL),
        if(precipitation < 0, 'precipitation', NULL),
        if(windspeed_kmh < 0, 'wind', NULL),
        if(r.city IS NULL, NULL, 'stuck'),
        if(s.city IS NULL, NULL, 'spike'),
        if(n.timestamp IS NULL, NULL, 'neighbour')
    ], lambda flag: flag IS NOT NULL) AS found,
    list_has_any(found, ['temperature', 'stuck', 'spike', 'neighbour']) AS bad_temperature
    FROM (SELECT * EXCLUDE (copies) FROM {{latest_observations}}) h
    LEFT JOIN {{stuck_temperature_runs}} r ON r.city = h.city AND h.timestamp BETWEEN r.start_time AND r.end_time
    LEFT JOIN {{temperature_spikes}} s ON s.city = h.city AND s.timestamp = h.timestamp
    LEFT JOIN {{neighbour_temperature_check}} n
        ON n.latitude = h.latitude AND n.longitude = h.longitude AND n.timestamp = h.timestamp
        AND n.temperature_c = h.temperature_c
)
SELECT
    * EXCLUDE (found, bad_temperature) REPLACE (
        if(bad_temperature, NULL, temperature_c) AS temperature_c,
        if(bad_temperature, NULL, feels_like_delta) AS feels_like_delta,
        if('humidity' IN found, NULL, relative_humidity_pct) AS relative_humidity_pct,
        greatest(precipitation, 0) AS precipitation,
        if(windspeed_kmh >= 0, windspeed_kmh, NULL) AS windspeed_kmh,
        if(windspeed_kmh >= 0, wind_category, 'unknown') AS wind_category,
        if(apparent_temperature_c IS NULL, 'unknown', heat_index_category) AS heat_index_category
    ),
    coalesce(array_to_string(found, ','), '') AS flags
FROM judged

-- The clean raw records with everything that is derived from them.
SELECT
    r.*,
    timestamp::date AS date,
    hour(timestamp) AS hour_of_day,
    round_even((apparent_temperature - temperature_2m) * 100, 0) / 100 AS feels_like_delta,
    coalesce(words, 'unknown') AS weather_description,
    CASE WHEN apparent_temperature < 10 THEN 'cold'
         WHEN apparent_temperature < 27 THEN 'comfortable'
         WHEN apparent_temperature < 32 THEN 'caution'
         WHEN apparent_temperature < 41 THEN 'extreme caution'
         WHEN apparent_temperature < 54 THEN 'danger'
         WHEN apparent_temperature >= 54 THEN 'extreme danger'
         ELSE 'unknown' END AS heat_index_category,
    CASE WHEN windspeed_10m < 1 THEN 'calm'
         WHEN windspeed_10m < 20 THEN 'light breeze'
         WHEN windspeed_10m < 40 THEN 'moderate breeze'
         WHEN windspeed_10m < 62 THEN 'strong breeze'
         WHEN windspeed_10m < 89 THEN 'near gale'
         WHEN windspeed_10m >= 89 THEN 'storm'
         ELSE 'unknown' END AS wind_category,
    precipitation > 0 AS is_rainy_hour
FROM {{shared/clean_records}} r
LEFT JOIN (
    -- WMO weather codes and the words stored for them.
    VALUES (0, 'Clear sky'), (1, 'Mainly clear'), (2, 'Partly cloudy'), (3, 'Overcast'), (45, 'Fog'),
        (48, 'Icy fog'), (51, 'Light drizzle'), (53, 'Moderate drizzle'), (55, 'Dense drizzle'),
        (61, 'Slight rain'), (63, 'Moderate rain'), (65, 'Heavy rain'), (71, 'Slight snow'),
        (73, 'Moderate snow'), (75, 'Heavy snow'), (77, 'Snow grains'), (80, 'Slight showers'),
        (81, 'Moderate showers'), (82, 'Violent showers'), (85, 'Slight snow showers'),
        (86, 'Heavy snow showers'), (95, 'Thunderstorm'), (96, 'Thunderstorm w/ hail'),
        (99, 'Thunderstorm w/ heavy hail')
) codes (code, words) USING (code)

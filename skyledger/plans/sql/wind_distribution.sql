SELECT
    city,
    count(*) FILTER (windspeed_kmh < 1) AS calm_hours,
    count(*) FILTER (windspeed_kmh >= 1 AND windspeed_kmh < 20) AS light_hours,
    count(*) FILTER (windspeed_kmh >= 20 AND windspeed_kmh < 40) AS moderate_hours,
    count(*) FILTER (windspeed_kmh >= 40 AND windspeed_kmh < 62) AS strong_hours,
    count(*) FILTER (windspeed_kmh >= 62 AND windspeed_kmh < 89) AS near_gale_hours,
    count(*) FILTER (windspeed_kmh >= 89) AS storm_hours,
    count(*) FILTER (windspeed_kmh IS NULL) AS unknown_hours,
    quantile_cont(windspeed_kmh, 0.5) AS median_kmh,
    quantile_cont(windspeed_kmh, 0.95) AS p95_kmh
FROM {{shared/hours}}
GROUP BY city

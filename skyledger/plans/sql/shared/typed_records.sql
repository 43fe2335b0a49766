-- Raw records with time and measures read, each measure's text kept as sent_<measure>.
SELECT
    batch_id, fetched_at, city, country, latitude, longitude,
    CASE WHEN strftime(try_strptime(r.timestamp, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = r.timestamp
        THEN try_strptime(r.timestamp, '%Y-%m-%dT%H:%M') END AS timestamp,
    r.timestamp AS sent_timestamp,
    COLUMNS('^(temperature_2m|relative_humidity_2m|precipitation|windspeed_10m|weathercode|apparent_temperature)$')
        AS 'sent_\1',
    CASE WHEN regexp_full_match(r.temperature_2m, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(r.temperature_2m AS double))
        THEN try_cast(r.temperature_2m AS double) END AS temperature_2m,
    CASE WHEN regexp_full_match(r.relative_humidity_2m, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(r.relative_humidity_2m AS double))
        THEN try_cast(r.relative_humidity_2m AS double) END AS relative_humidity_2m,
    CASE WHEN regexp_full_match(r.precipitation, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(r.precipitation AS double))
        THEN try_cast(r.precipitation AS double) END AS precipitation,
    CASE WHEN regexp_full_match(r.windspeed_10m, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(r.windspeed_10m AS double))
        THEN try_cast(r.windspeed_10m AS double) END AS windspeed_10m,
    CASE WHEN regexp_full_match(r.weathercode, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(r.weathercode AS double))
        THEN try_cast(r.weathercode AS double) END AS weathercode,
    CASE WHEN regexp_full_match(r.apparent_temperature, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(r.apparent_temperature AS double))
        THEN try_cast(r.apparent_temperature AS double) END AS apparent_temperature
FROM raw_records r

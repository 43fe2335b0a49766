WITH split AS (
    SELECT line_id, csv_text, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields,
        [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '') FOR f IN fields] AS texts
    FROM preview_lines
),
readings AS (
    SELECT line_id, texts,
        [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(t AS double))
            THEN try_cast(t AS double) END FOR t IN texts] AS numbers,
        [CASE WHEN regexp_full_match(t, ' *[+-]?\d+ *') THEN try_cast(t AS bigint) END FOR t IN texts] AS integers,
        [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_cast(t AS date) END FOR t IN texts] AS dates,
        [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?') THEN try_cast(t AS timestamp)
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(try_cast(t AS timestamptz))) END FOR t IN texts] AS times,
        [CASE lower(t) WHEN 'true' THEN true WHEN 'false' THEN false END FOR t IN texts] AS flags
    FROM split
    WHERE len(fields) = 19 AND array_to_string(fields, ',') = csv_text
        AND texts IS DISTINCT FROM (SELECT list(column_name) FROM (DESCRIBE hourly_observations))
)
SELECT
    line_id,
    texts[1] AS city,
    texts[2] AS country,
    numbers[3] AS latitude,
    numbers[4] AS longitude,
    times[5] AS timestamp,
    dates[6] AS date,
    integers[7] AS hour_of_day,
    numbers[8] AS temperature_c,
    numbers[9] AS apparent_temperature_c,
    numbers[10] AS feels_like_delta,
    numbers[11] AS relative_humidity_pct,
    numbers[12] AS precipitation,
    numbers[13] AS windspeed_kmh,
    integers[14] AS wmo_weather_code,
    texts[15] AS weather_description,
    texts[16] AS heat_index_category,
    texts[17] AS wind_category,
    flags[18] AS is_rainy_hour,
    times[19] AS ingested_at
FROM readings

WITH loads AS (
    SELECT city, ingested_at, country, latitude, longitude FROM hourly_observations
    QUALIFY row_number() OVER (PARTITION BY city, ingested_at ORDER BY latitude DESC, longitude DESC, country DESC) = 1
),
stretches AS (
    SELECT city, country, latitude, longitude, min(ingested_at) AS valid_from, count(*) AS loads
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city ORDER BY ingested_at)
            - row_number() OVER (PARTITION BY city, country, latitude, longitude ORDER BY ingested_at) AS stretch
        FROM loads
    )
    GROUP BY city, country, latitude, longitude, stretch
)
SELECT city, (row_number() OVER in_time)::int AS version, country, latitude, longitude, valid_from,
    lead(valid_from) OVER in_time AS valid_to, loads
FROM stretches
WINDOW in_time AS (PARTITION BY city ORDER BY valid_from)

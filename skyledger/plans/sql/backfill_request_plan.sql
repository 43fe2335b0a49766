WITH calendar AS (
    SELECT city,
        first(latitude ORDER BY ingested_at DESC, latitude DESC) AS latitude,
        first(longitude ORDER BY ingested_at DESC, latitude DESC, longitude DESC) AS longitude,
        unnest(generate_series(min(date), DATE '2024-01-30', INTERVAL 1 DAY))::date AS date
    FROM hourly_observations
    GROUP BY city
),
incomplete AS (
    SELECT *, 24 - coalesce(covered, 0) AS missing,
        date - (row_number() OVER (PARTITION BY city ORDER BY date))::int AS stretch
    FROM calendar
    LEFT JOIN (
        SELECT city, date, count(DISTINCT timestamp) AS covered
        FROM hourly_observations WHERE temperature_c IS NOT NULL GROUP BY ALL
    ) USING (city, date)
    WHERE coalesce(covered, 0) < 24
)
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*) AS dates,
    sum(missing)::bigint AS missing_hours, latitude, longitude
FROM incomplete
GROUP BY city, stretch, latitude, longitude

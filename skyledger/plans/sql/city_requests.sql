SELECT
    run_id,
    (position - 1)::int AS list_position,
    regexp_replace(typed, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS city_query,
    started_at::date - coalesce(days_back, 7) AS start_date,
    started_at::date AS end_date
FROM (
    SELECT *, unnest(names) AS typed, generate_subscripts(names, 1) AS position
    FROM (
        SELECT *, string_split(coalesce(nullif(cities, ''), 'Chennai,Mumbai,Delhi,Bengaluru,Hyderabad'), ',') AS names
        FROM fetch_runs
    )
)

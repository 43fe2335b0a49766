SELECT
    run_id, list_position, city, watermark,
    greatest(r.start_date, (watermark + INTERVAL 1 HOUR)::date) AS start_date,
    end_date,
    greatest(end_date - greatest(r.start_date, (watermark + INTERVAL 1 HOUR)::date) + 1, 0) AS dates_to_fetch,
    greatest(end_date - r.start_date + 1, 0) - dates_to_fetch AS dates_saved
FROM {{city_requests}} r
LEFT JOIN {{shared/cache_entries}} USING (city_query)
LEFT JOIN (SELECT city, max(timestamp) AS watermark FROM hourly_observations GROUP BY ALL) USING (city)

WITH offered AS (SELECT city, timestamp, ingested_at FROM {{transform_observations}}),
stored_marks AS (SELECT city, max(timestamp) AS old_watermark FROM hourly_observations GROUP BY ALL),
loads AS (
    SELECT city, ingested_at, max(max(timestamp)) OVER (
        PARTITION BY city ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM offered
    GROUP BY city, ingested_at
),
appended AS (
    SELECT DISTINCT city, timestamp
    FROM offered JOIN loads USING (city, ingested_at) LEFT JOIN stored_marks USING (city)
    WHERE timestamp > coalesce(greatest(old_watermark, reached), '-infinity')
),
result AS (SELECT city, timestamp FROM hourly_observations UNION SELECT * FROM appended)
SELECT
    city, old_watermark, new_watermark,
    (SELECT count(*) FROM appended a WHERE a.city = c.city) AS appended_rows,
    (SELECT count(*) FROM offered o WHERE o.city = c.city)
        - (SELECT count(*) FROM appended a WHERE a.city = c.city) AS skipped_rows,
    (SELECT count(*) FROM (SELECT city, timestamp FROM offered EXCEPT SELECT * FROM result) l WHERE l.city = c.city)
        AS lost_hours
FROM (SELECT city, max(timestamp) AS new_watermark FROM result GROUP BY ALL) c
LEFT JOIN stored_marks USING (city)

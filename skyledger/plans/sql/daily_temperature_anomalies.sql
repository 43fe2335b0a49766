WITH means AS (
    SELECT city, date, avg(temperature_c) AS avg_temp_c
    FROM {{shared/hours}} WHERE temperature_c IS NOT NULL GROUP BY ALL
)
SELECT
    d.*, count(b.date) AS baseline_days, avg(b.avg_temp_c) AS baseline_c, d.avg_temp_c - baseline_c AS anomaly_c,
    d.avg_temp_c - max(b.avg_temp_c) FILTER (b.date = d.date - 1) AS change_c
FROM means d
LEFT JOIN means b ON b.city = d.city AND b.date BETWEEN d.date - 7 AND d.date - 1
GROUP BY d.city, d.date, d.avg_temp_c

WITH ranked AS (
    SELECT date_trunc('week', date)::date AS week_start, city, count(*) AS hours,
        round(sum(precipitation::decimal(24, 9)), 2)::double AS total_rain_mm,
        rank() OVER (PARTITION BY week_start ORDER BY total_rain_mm DESC) AS rain_rank
    FROM {{shared/hours}}
    GROUP BY week_start, city
)
SELECT this.*, earlier.rain_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier ON earlier.city = this.city AND earlier.week_start = this.week_start - 7

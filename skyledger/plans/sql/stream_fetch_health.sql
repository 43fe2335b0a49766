SELECT
    endpoint,
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS attempts,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (http_status = 200) AS successes,
    count(*) FILTER (http_status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (http_status IS NULL OR http_status != 200 AND http_status NOT BETWEEN 400 AND 599)
        AS other_failures,
    count(*) FILTER (http_status IS DISTINCT FROM 200) / count(*) AS failure_share
FROM {{shared/attempts}}
GROUP BY ALL

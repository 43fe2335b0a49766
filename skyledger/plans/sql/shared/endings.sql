-- Each request played through attempts 1 to 3, and the attempt that ended it.
SELECT
    endpoint, run_id, list_position, attempt::int AS attempts, [0, 5, 15][attempt] AS wait_seconds,
    CASE WHEN is_transient THEN 'exhausted' WHEN http_status = 200 THEN 'ok' ELSE 'failed' END AS outcome,
    http_status, error_kind, CASE WHEN outcome = 'ok' THEN body END AS body, received_at
FROM (
    SELECT *, received_at IS NULL
        OR coalesce(http_status BETWEEN 500 AND 599, false)
        OR coalesce(error_kind IN ('timeout', 'connection'), false) AS is_transient
    FROM (SELECT DISTINCT endpoint, run_id, list_position, unnest([1, 2, 3]) AS attempt FROM {{shared/attempts}})
    LEFT JOIN {{shared/attempts}} USING (endpoint, run_id, list_position, attempt)
)
WHERE NOT is_transient OR attempt = 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY endpoint, run_id, list_position)

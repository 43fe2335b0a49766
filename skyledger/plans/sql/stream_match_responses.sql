SELECT
    g.run_id, g.list_position, g.attempt, g.received_at AS geocoded_at, min(w.received_at) AS answered_at,
    (epoch_us(answered_at) - epoch_us(g.received_at)) / 1e6 AS latency_seconds
FROM {{shared/answers}} g
LEFT JOIN (SELECT * FROM weather_responses WHERE http_status = 200) w
    ON w.run_id = g.run_id AND w.list_position = g.list_position
    AND w.received_at BETWEEN g.received_at AND g.received_at + INTERVAL 10 MINUTE
WHERE g.endpoint = 'geocode' AND json_array_length(g.document, '$.results') > 0
GROUP BY g.run_id, g.list_position, g.attempt, g.received_at

SELECT h.* EXCLUDE (attempt, received_at)
FROM {{shared/answer_hours}} h
JOIN {{shared/endings}} e USING (run_id, list_position)
WHERE endpoint = 'weather' AND outcome = 'ok' AND attempt = attempts

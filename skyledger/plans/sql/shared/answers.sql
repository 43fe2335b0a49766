-- Every attempt with status 200, with its body as a JSON document if that is valid.
SELECT *, try_cast(CASE WHEN json_valid(body) THEN body END AS json) AS document
FROM {{shared/attempts}}
WHERE http_status = 200

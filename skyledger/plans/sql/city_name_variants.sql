WITH names AS (
    SELECT city, lower(nfc_normalize(city)) AS folded, count(*) AS row_count FROM hourly_observations GROUP BY ALL
)
SELECT city, row_count, commonest_spelling, spellings
FROM names
JOIN (
    SELECT folded, first(city ORDER BY row_count DESC, city) AS commonest_spelling, count(*) AS spellings
    FROM names
    GROUP BY ALL
) USING (folded)
WHERE spellings > 1

SELECT diagnosis, total_billed
FROM @visits_by_diagnosis
ORDER BY total_billed DESC NULLS LAST, diagnosis NULLS FIRST
LIMIT 3

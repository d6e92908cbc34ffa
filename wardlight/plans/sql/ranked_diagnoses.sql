SELECT diagnosis, total_billed, rank() OVER (ORDER BY total_billed DESC NULLS LAST)::INT AS rnk
FROM @visits_by_diagnosis
QUALIFY rnk <= 3

SELECT provider_name, avg_satisfaction AS avg_sat, 'Worst' AS flag
FROM @provider_league
WHERE total_visits >= 100
ORDER BY avg_sat NULLS FIRST, provider_name NULLS FIRST
LIMIT 1

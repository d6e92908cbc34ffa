SELECT provider_name, avg_satisfaction AS avg_sat, 'Best' AS flag
FROM @provider_league
WHERE total_visits >= 100
ORDER BY avg_sat DESC NULLS LAST, provider_name NULLS FIRST
LIMIT 1

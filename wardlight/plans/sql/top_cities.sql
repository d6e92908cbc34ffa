SELECT city, region, count(*) AS total_visits
FROM @described_visits
GROUP BY ALL
ORDER BY total_visits DESC, city NULLS FIRST, region NULLS FIRST
LIMIT 10

SELECT gender, count(*) AS total_visits FROM @described_visits GROUP BY ALL

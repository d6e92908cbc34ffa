SELECT referral_source, count(*) AS total_visits FROM fact_visits GROUP BY ALL

SELECT * FROM @report_providers ORDER BY total_visits DESC

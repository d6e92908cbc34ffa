SELECT total_visits FROM @headline_measures

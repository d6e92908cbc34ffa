SELECT total_billed FROM @headline_measures

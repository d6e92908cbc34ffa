SELECT total_patients_seen FROM @headline_measures

SELECT avg_length_of_stay_days FROM @headline_measures

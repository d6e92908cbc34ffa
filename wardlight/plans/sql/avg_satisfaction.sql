SELECT avg_satisfaction FROM @headline_measures

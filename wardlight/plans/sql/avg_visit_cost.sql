SELECT avg_visit_cost FROM @headline_measures

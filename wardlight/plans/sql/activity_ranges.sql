SELECT * FROM @visit_date_range POSITIONAL JOIN @patient_age_range POSITIONAL JOIN @admission_window

SELECT * FROM @report_patients ORDER BY total_spend DESC NULLS LAST, patient_id NULLS FIRST LIMIT 20

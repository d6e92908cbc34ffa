SELECT * FROM @report_patients

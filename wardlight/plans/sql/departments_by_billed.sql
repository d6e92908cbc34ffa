SELECT * FROM @report_departments ORDER BY total_billed DESC NULLS LAST

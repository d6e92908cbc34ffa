SELECT department, year(discharge_date)::INT AS discharge_year,
    count(*) AS stays, count(*) FILTER (readmitted) AS readmitted_stays,
    ((2000 * readmitted_stays // stays + 1) // 2 * 0.1)::DECIMAL(5, 1) AS readmission_pct
FROM @stay_outcomes
LEFT JOIN dim_departments USING (department_id)
GROUP BY department, discharge_year

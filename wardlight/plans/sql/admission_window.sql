SELECT min(admitted_date) AS first_admission, max(discharge_date) AS last_discharge,
    count(admitted_date) AS admissions_with_dates
FROM fact_visits

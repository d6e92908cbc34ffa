SELECT department, admitted_date + elapsed::INT AS night,
    count(*) AS occupied_beds, count(DISTINCT patient_id) AS patients
FROM (SELECT *, unnest(range(stay_days)) AS elapsed FROM @described_visits WHERE stay_days > 0)
GROUP BY ALL

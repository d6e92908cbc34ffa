WITH people AS (
    SELECT patient_id, region, least(greatest(age // 10, 2), 6) AS age_group,
        count(*) OVER (PARTITION BY age_group) / count(*) OVER (PARTITION BY age_group, region)
            AS weight
    FROM dim_patients
    LEFT JOIN dim_cities USING (city_id)
    WHERE age IS NOT NULL
),
stays AS (
    SELECT patient_id, year(admitted_date)::INT AS admission_year, count(*) AS stays
    FROM fact_visits
    JOIN people USING (patient_id)
    WHERE admitted_date IS NOT NULL
    GROUP BY ALL
)
SELECT region, admission_year, count(*) AS patients, coalesce(sum(stays), 0)::BIGINT AS admissions,
    1000 * admissions / patients AS crude_rate,
    1000 * coalesce(fsum(stays * weight), 0) / fsum(weight) AS standardised_rate
FROM (SELECT *, unnest((SELECT list(DISTINCT admission_year) FROM stays)) AS admission_year FROM people)
LEFT JOIN stays USING (patient_id, admission_year)
GROUP BY region, admission_year

-- The research extract, with the patient's id in place of the pseudonym.
WITH people AS (
    SELECT patient_id,
        CASE  -- the published age groups
            WHEN age < 30 THEN '18-29' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
            WHEN age < 60 THEN '50-59' ELSE '60+'
        END AS age_group,
        gender, race, region, city
    FROM dim_patients
    LEFT JOIN dim_cities USING (city_id)
    SEMI JOIN fact_visits USING (patient_id)
),
level0 AS (
    SELECT *, count(*) OVER (PARTITION BY age_group, gender, race, region, city) AS size FROM people
),
level1 AS (
    SELECT * REPLACE (
        NULL AS city, count(*) OVER (PARTITION BY age_group, gender, race, region) AS size
    )
    FROM level0 WHERE size < 5
),
level2 AS (
    SELECT * REPLACE (NULL AS race, count(*) OVER (PARTITION BY age_group, gender, region) AS size)
    FROM level1 WHERE size < 5
),
level3 AS (
    SELECT * REPLACE (NULL AS region, count(*) OVER (PARTITION BY age_group, gender) AS size)
    FROM level2 WHERE size < 5
)
SELECT patient_id, detail_level, age_group, gender, race, region, city,
    year(date_of_visit)::INT AS visit_year, department_id, diagnosis_id, service_type, visit_cost
FROM (
    SELECT *, 0 AS detail_level FROM level0 UNION ALL SELECT *, 1 FROM level1
    UNION ALL SELECT *, 2 FROM level2 UNION ALL SELECT *, 3 FROM level3
)
JOIN @priced_visits USING (patient_id)
WHERE size >= 5

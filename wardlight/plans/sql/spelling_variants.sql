WITH spellings AS (
    SELECT attribute, member, count(*) AS row_count
    FROM (
        SELECT service_type, referral_source, emergency_visit, payment_status, room_type
        FROM fact_visits
        UNION ALL BY NAME SELECT gender, race FROM dim_patients
        UNION ALL BY NAME SELECT provider_name FROM dim_providers
        UNION ALL BY NAME SELECT city, region FROM dim_cities
        UNION ALL BY NAME SELECT department FROM dim_departments
        UNION ALL BY NAME SELECT diagnosis FROM dim_diagnoses
        UNION ALL BY NAME SELECT procedure_name FROM dim_procedures
        UNION ALL BY NAME SELECT insurance_provider FROM dim_insurance
    )
    UNPIVOT (member FOR attribute IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT *,
    arg_min(member, (-row_count, member)) OVER (PARTITION BY attribute, lower(trim(member, ' ')))
        AS usual_member
FROM spellings
QUALIFY member <> usual_member

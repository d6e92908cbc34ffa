WITH cases AS (
    SELECT department, year(date_of_visit)::INT AS visit_year, diagnosis_id, service_type,
        count(*) AS visits, sum(visit_cost) AS billed
    FROM @priced_visits
    LEFT JOIN dim_departments USING (department_id)
    WHERE date_of_visit IS NOT NULL AND visit_cost IS NOT NULL
    GROUP BY ALL
),
years AS (
    SELECT b.department, b.visit_year, sum(b.visits) AS visits, sum(b.billed)::BIGINT AS billed,
        coalesce(fsum(b.visits * (b.billed / b.visits - a.billed / a.visits)), 0) AS price
    FROM cases AS b
    LEFT JOIN cases AS a ON a.visit_year = b.visit_year - 1
        AND a.department IS NOT DISTINCT FROM b.department
        AND a.diagnosis_id IS NOT DISTINCT FROM b.diagnosis_id
        AND a.service_type IS NOT DISTINCT FROM b.service_type
    GROUP BY ALL
),
effects AS (
    SELECT b.department, b.visit_year, b.billed AS total_billed, a.billed AS prior_billed,
        (b.visits - a.visits) * (a.billed / a.visits) AS volume,
        b.billed - a.billed - volume - b.price AS mix, b.price
    FROM years AS b
    JOIN years AS a
        ON a.visit_year = b.visit_year - 1 AND a.department IS NOT DISTINCT FROM b.department
)
SELECT department, visit_year, total_billed, prior_billed,
    if(abs(volume) <= 0.001, 0, volume) AS volume_effect,
    if(abs(mix) <= 0.001, 0, mix) AS mix_effect,
    if(abs(price) <= 0.001, 0, price) AS price_effect
FROM effects

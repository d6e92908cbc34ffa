WITH weeks AS (
    SELECT region, diagnosis_id, date_trunc('week', date_of_visit)::DATE AS week_start,
        count(DISTINCT patient_id) AS patients
    FROM fact_visits
    LEFT JOIN dim_patients USING (patient_id)
    LEFT JOIN dim_cities USING (city_id)
    WHERE date_of_visit IS NOT NULL AND patient_id IS NOT NULL AND diagnosis_id IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT b.*, coalesce(sum(a.patients), 0) / 8 AS baseline_mean,
        sqrt(coalesce(sum(a.patients ** 2), 0) / 8 - baseline_mean ** 2) AS baseline_sd
    FROM weeks AS b
    LEFT JOIN weeks AS a ON a.region IS NOT DISTINCT FROM b.region
        AND a.diagnosis_id = b.diagnosis_id
        AND a.week_start BETWEEN b.week_start - 56 AND b.week_start - 7
    WHERE b.patients >= 5 AND b.week_start >= (SELECT min(week_start) + 56 FROM weeks)
    GROUP BY b.region, b.diagnosis_id, b.week_start, b.patients
)
SELECT * FROM baselines WHERE patients > baseline_mean + 3 * baseline_sd

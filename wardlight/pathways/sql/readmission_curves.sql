WITH stays AS (
    SELECT department,
        DATE '2026-01-01' - discharge_date AS observed,
        (
            SELECT min(later.admitted_date)
            FROM (SELECT DISTINCT patient_id, admitted_date FROM fact_visits) AS later
            WHERE later.patient_id = stay.patient_id AND later.admitted_date > stay.discharge_date
        ) - discharge_date AS returned
    FROM @described_visits AS stay
    WHERE patient_id IS NOT NULL AND stay_days >= 0
),
steps AS (
    SELECT days.department, day::INT AS days_after,
        count(*) AS at_risk, count(*) FILTER (returned = day) AS readmissions
    FROM (SELECT DISTINCT department, returned AS day FROM stays WHERE returned <= observed) AS days
    JOIN stays ON stays.department IS NOT DISTINCT FROM days.department
    WHERE observed >= day AND (returned IS NULL OR returned >= day)
    GROUP BY ALL
)
SELECT *,
    1 - product((at_risk - readmissions) / at_risk)
        OVER (PARTITION BY department ORDER BY days_after) AS cumulative_risk
FROM steps

WITH steps AS (
    SELECT department AS from_department, lead(department) OVER history AS to_department,
        lead(date_of_visit) OVER history - date_of_visit AS gap
    FROM @described_visits
    WHERE patient_id IS NOT NULL AND date_of_visit IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY date_of_visit, visit_id)
)
SELECT from_department, to_department, count(*) AS transitions, avg(gap) AS avg_gap_days,
    count(*) / sum(count(*)) OVER (PARTITION BY from_department) AS share_of_departures
FROM steps
WHERE gap IS NOT NULL
GROUP BY from_department, to_department

WITH departments AS @visits_by_department,
compared AS (
    SELECT department, total_billed,
        (SELECT sum(total_billed) // count(total_billed) FROM departments)::BIGINT
            AS avg_dept_billed
    FROM departments
)
SELECT *, total_billed - avg_dept_billed AS diff_from_avg,
    CASE sign(diff_from_avg)
        WHEN 1 THEN 'Above Average' WHEN -1 THEN 'Below Average' ELSE 'Average'
    END AS performance
FROM compared

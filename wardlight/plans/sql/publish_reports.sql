SELECT 'report_patients' AS view_name, count(*) AS row_count,
    sum(total_visits)::BIGINT AS total_visits, sum(total_spend)::BIGINT AS total_billed
FROM @report_patients
UNION ALL
SELECT 'report_providers', count(*), sum(total_visits)::BIGINT, sum(total_billed)::BIGINT
FROM @report_providers
UNION ALL
SELECT 'report_departments', count(*), sum(total_visits)::BIGINT, sum(total_billed)::BIGINT
FROM @report_departments

-- The two names below hide the stored tables, so the report is computed on the fresh load.
WITH fact_visits AS @build_warehouse,
dim_departments AS (
    SELECT department_id, department
    FROM @clean_departments
    WHERE delivery_id = @last_sound_delivery
)
SELECT * FROM @report_departments

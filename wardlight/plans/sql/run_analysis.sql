SELECT 1 AS stage, 'table_inventory' AS result_name, count(*) AS row_count FROM @table_inventory
UNION ALL SELECT 1, 'profile_columns', count(*) FROM @profile_columns
UNION ALL SELECT 2, 'dimension_members', count(*) FROM @dimension_members
UNION ALL SELECT 2, 'cities_per_region', count(*) FROM @cities_per_region
UNION ALL SELECT 2, 'provider_roster', count(*) FROM @provider_roster
UNION ALL SELECT 3, 'activity_ranges', count(*) FROM @activity_ranges
UNION ALL SELECT 4, 'headline_measures', count(*) FROM @headline_measures
UNION ALL SELECT 4, 'kpi_summary', count(*) FROM @kpi_summary
UNION ALL SELECT 5, 'visits_by_department', count(*) FROM @visits_by_department
UNION ALL SELECT 5, 'visits_by_diagnosis', count(*) FROM @visits_by_diagnosis
UNION ALL SELECT 5, 'visits_by_procedure', count(*) FROM @visits_by_procedure
UNION ALL SELECT 5, 'visits_by_service_type', count(*) FROM @visits_by_service_type
UNION ALL SELECT 5, 'visits_by_region', count(*) FROM @visits_by_region
UNION ALL SELECT 5, 'visits_by_gender', count(*) FROM @visits_by_gender
UNION ALL SELECT 5, 'visits_by_race', count(*) FROM @visits_by_race
UNION ALL SELECT 5, 'visits_by_insurer', count(*) FROM @visits_by_insurer
UNION ALL SELECT 5, 'visits_by_referral_source', count(*) FROM @visits_by_referral_source
UNION ALL SELECT 5, 'payment_status_share', count(*) FROM @payment_status_share
UNION ALL SELECT 6, 'top_diagnoses', count(*) FROM @top_diagnoses
UNION ALL SELECT 6, 'ranked_diagnoses', count(*) FROM @ranked_diagnoses
UNION ALL SELECT 6, 'provider_league', count(*) FROM @provider_league
UNION ALL SELECT 6, 'best_and_worst_provider', count(*) FROM @best_and_worst_provider
UNION ALL SELECT 6, 'top_cities', count(*) FROM @top_cities
UNION ALL SELECT 7, 'yearly_trend', count(*) FROM @yearly_trend
UNION ALL SELECT 7, 'monthly_trend', count(*) FROM @monthly_trend
UNION ALL SELECT 7, 'seasonality', count(*) FROM @seasonality
UNION ALL SELECT 7, 'running_billed', count(*) FROM @running_billed
UNION ALL SELECT 7, 'month_over_month', count(*) FROM @month_over_month
UNION ALL SELECT 7, 'department_vs_average', count(*) FROM @department_vs_average
UNION ALL SELECT 7, 'department_share', count(*) FROM @department_share
UNION ALL SELECT 7, 'service_type_share', count(*) FROM @service_type_share
UNION ALL SELECT 7, 'visit_cost_bands', count(*) FROM @visit_cost_bands
UNION ALL SELECT 7, 'patient_value_segments', count(*) FROM @patient_value_segments
UNION ALL SELECT 7, 'age_group_summary', count(*) FROM @age_group_summary
UNION ALL SELECT 8, 'top_patients_by_spend', count(*) FROM @top_patients_by_spend
UNION ALL SELECT 8, 'report_providers', count(*) FROM @report_providers
UNION ALL SELECT 8, 'report_departments', count(*) FROM @report_departments

-- Every line received, with the number of fields its file should have (null for foreign files).
SELECT *,
    CASE
        WHEN file_name = 'visits.csv' AND landed_in = 'visit_lines' THEN 20
        WHEN landed_in IN ('patient_lines', 'provider_lines') THEN 6
        WHEN file_name = 'cities.csv' THEN 3
        WHEN file_name IN ('departments.csv', 'diagnoses.csv', 'procedures.csv', 'insurance.csv')
            THEN 2
    END AS expected_fields,
    string_split(line_text, ',') AS parts,
    line_no > 1 AND NOT regexp_full_match(line_text, '[ \t\r]*') AS is_data
FROM (
    SELECT *, 'visits.csv' AS file_name, 'visit_lines' AS landed_in FROM visit_lines
    UNION ALL BY NAME
    SELECT *, 'patients.csv' AS file_name, 'patient_lines' AS landed_in FROM patient_lines
    UNION ALL BY NAME
    SELECT *, 'providers.csv' AS file_name, 'provider_lines' AS landed_in FROM provider_lines
    UNION ALL BY NAME
    SELECT *, 'lookup_lines' AS landed_in FROM lookup_lines
)

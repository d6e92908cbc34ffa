SELECT table_name AS tbl, row_count AS rows
FROM @table_inventory
WHERE table_name IN ('dim_patients', 'dim_providers', 'dim_cities', 'fact_visits')

WITH mentions AS (
    SELECT *, 'catalog' AS place FROM $normalize_rules
    UNION ALL BY NAME SELECT *, 'refreshes' AS place FROM $tracked_tables
    UNION ALL BY NAME SELECT *, 'executions' AS place FROM $enrolled_tables)
SELECT data_schema, data_table,
       count(DISTINCT rule_id) FILTER (status = 'Active') AS active_rules,
       count(DISTINCT rule_id) FILTER (status = 'Active' AND data_column IS NULL) AS table_rules,
       count(DISTINCT data_column) FILTER (status = 'Active') AS covered_columns,
       CASE WHEN NOT bool_or(place = 'refreshes') THEN 'no_refresh_row'
            WHEN NOT bool_or(place = 'executions') THEN 'no_execution_row'
            WHEN active_rules = 0 THEN 'no_active_rules'
            WHEN table_rules = 0 THEN 'no_table_rules'
            WHEN covered_columns = 0 THEN 'no_column_rules' END AS gap
FROM mentions
WHERE data_schema IS NOT NULL AND data_table IS NOT NULL
GROUP BY data_schema, data_table

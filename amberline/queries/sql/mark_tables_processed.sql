SELECT data_schema, data_table, coalesce(done, table_processed_today) AS table_processed_today
FROM table_executions
LEFT JOIN (SELECT *, 'Y' AS done FROM $pending_tables) USING (data_schema, data_table)

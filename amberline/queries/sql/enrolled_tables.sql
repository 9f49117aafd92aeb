-- The execution state with trimmed, non-null names.
SELECT trim(data_schema, $white_space) AS data_schema,
       trim(data_table, $white_space) AS data_table,
       table_processed_today
FROM table_executions
WHERE data_schema IS NOT NULL AND data_table IS NOT NULL

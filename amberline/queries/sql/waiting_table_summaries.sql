-- What a run would report for each table that is not processed yet.
WITH waiting AS (
    SELECT DISTINCT data_schema, data_table FROM table_executions WHERE table_processed_today = 'N')
SELECT data_schema, data_table,
       count(DISTINCT [rule_id]) FILTER (status = 'Active') AS total_rules,
       count(result_rag) AS successful_rules,
       count(DISTINCT [rule_id]) FILTER (error_code IS NOT NULL) AS failed_rules,
       count(DISTINCT [asset_id, data_source, data_column])
           FILTER (error_code IS NULL AND data_column IS NOT NULL) AS elements,
       CASE WHEN bool_or(result_rag = 'Red') THEN 'Red'
            WHEN bool_or(result_rag = 'Amber') THEN 'Amber'
            WHEN bool_or(result_rag = 'Green') THEN 'Green' END AS overall_table_health,
       'Y' AS table_processed_today
FROM waiting LEFT JOIN $rule_outcomes USING (data_schema, data_table)
GROUP BY data_schema, data_table

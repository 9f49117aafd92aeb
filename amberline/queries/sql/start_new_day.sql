WITH known AS (
    SELECT data_schema, data_table, bool_or(table_processed_today = 'Y') IS TRUE AS was_processed
    FROM $enrolled_tables
    GROUP BY ALL),
wanted AS (
    SELECT DISTINCT data_schema, data_table FROM $normalize_rules
    WHERE status = 'Active' AND data_schema IS NOT NULL AND data_table IS NOT NULL)
SELECT data_schema, data_table, 'N' AS table_processed_today,
       if(was_processed, DATE '2024-01-30', NULL) AS last_processed_date,
       CASE was_processed WHEN true THEN 'reset' WHEN false THEN 'kept' ELSE 'inserted' END
           AS merge_action
FROM known FULL JOIN wanted USING (data_schema, data_table)

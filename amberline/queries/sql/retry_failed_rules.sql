WITH only_failed AS (
    SELECT rule_id FROM execution_status WHERE snapshot_date = DATE '2024-01-30'
    GROUP BY rule_id HAVING bool_or(is_successful = 'N') AND NOT bool_or(is_successful = 'Y')),
retried AS (
    SELECT * FROM $rule_outcomes
    SEMI JOIN $processed_tables USING (data_schema, data_table)
    SEMI JOIN only_failed USING (rule_id)
    WHERE definitions = 1),
mended AS (SELECT * FROM retried WHERE error_code IS NULL),
latest AS (
    SELECT rule_id, result_rag FROM rule_results ANTI JOIN retried USING (rule_id)
    WHERE is_latest_snapshot_flag = 'Y' AND rule_level IN ('Table', 'Data Element')
    UNION ALL SELECT rule_id, result_rag FROM mended),
health AS (
    SELECT data_schema, data_table,
           CASE WHEN bool_or(result_rag = 'Red') THEN 'Red'
                WHEN bool_or(result_rag = 'Amber') THEN 'Amber'
                ELSE 'Green' END AS overall_table_health
    FROM latest JOIN $classified_rules USING (rule_id)
    SEMI JOIN mended USING (data_schema, data_table)
    GROUP BY data_schema, data_table)
SELECT rule_id, data_schema, data_table, if(error_code IS NULL, 'Y', 'N') AS is_successful,
       error_code, rule_result, result_rag, overall_table_health
FROM retried LEFT JOIN health USING (data_schema, data_table)

SELECT data_schema, data_table,
       count(*) AS total_rules,
       count(*) FILTER (is_successful = 'Y') AS successful_rules,
       count(*) FILTER (is_successful = 'N') AS failed_rules
FROM (SELECT DISTINCT rule_id, data_schema, data_table FROM $normalize_rules)
JOIN $processed_tables USING (data_schema, data_table)
JOIN execution_status USING (rule_id)
WHERE is_latest_snapshot_flag = 'Y'
GROUP BY ALL

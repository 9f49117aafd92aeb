WITH graded AS (
    SELECT DISTINCT ON (rule_id) rule_id, snapshot_date AS graded_on, rule_result, result_rag
    FROM rule_results
    WHERE is_latest_snapshot_flag = 'Y'
    ORDER BY snapshot_date DESC, execution_start DESC, execution_id DESC),
failed AS (
    SELECT DISTINCT ON (rule_id) rule_id, snapshot_date AS failed_on, error_message
    FROM execution_status
    WHERE is_latest_snapshot_flag = 'Y' AND is_successful = 'N'
    ORDER BY snapshot_date DESC, error_message DESC NULLS LAST),
active AS (SELECT DISTINCT rule_id, config_error FROM $validated_rules WHERE status = 'Active')
SELECT active.rule_id, data_source, data_schema, data_table, data_column, rule_description,
       graded_on, rule_result, result_rag, failed_on, error_message, active.config_error
FROM active
LEFT JOIN $validated_rules AS own
    ON own.rule_id IS NOT DISTINCT FROM active.rule_id AND own.definitions = 1
LEFT JOIN graded ON graded.rule_id = active.rule_id
LEFT JOIN failed ON failed.rule_id IS NOT DISTINCT FROM active.rule_id

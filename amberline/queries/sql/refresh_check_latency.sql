WITH checks AS (
    SELECT DISTINCT data_schema, data_table, execution_start
    FROM rule_results JOIN $normalize_rules USING (rule_id))
SELECT event_id, dataset_id, table_name, refreshed_at::DATE AS refresh_date,
       min(epoch_us(execution_start) - epoch_us(refreshed_at)) // 1000000 AS wait_seconds
FROM refresh_events
LEFT JOIN checks
    ON data_schema = dataset_id AND data_table = table_name
    AND execution_start::DATE = refreshed_at::DATE AND execution_start >= refreshed_at
GROUP BY ALL

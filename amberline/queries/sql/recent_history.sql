SELECT rule_id, snapshot_date, execution_start, execution_id, numerator_result, process_days,
       count(*) OVER (PARTITION BY rule_id) < process_days AS warming_up
FROM rule_results JOIN $variance_rules USING (rule_id)
QUALIFY process_days >= row_number() OVER (
    PARTITION BY rule_id ORDER BY snapshot_date DESC, execution_start DESC, execution_id DESC)

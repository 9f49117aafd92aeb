SELECT rule_id, rule_level, DATE '2024-01-30' AS snapshot_date, cde_flag,
       'Y' AS is_latest_snapshot_flag, numerator_result, denominator_result, rule_result,
       threshold_type, amber AS amber_threshold, red AS red_threshold, result_rag
FROM $rule_outcomes SEMI JOIN $pending_tables USING (data_schema, data_table)
WHERE error_code IS NULL

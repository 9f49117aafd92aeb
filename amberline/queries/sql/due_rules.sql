SELECT rule_id, data_schema, data_table, data_column, rule_level, check_kind, check_mode
FROM $pending_rules
WHERE status = 'Active'

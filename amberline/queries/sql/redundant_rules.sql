SELECT rule_id, data_schema, data_table, data_column,
       first(rule_id) OVER same_check AS repeats_rule_id,
       [amber, red] <> first([amber, red]) OVER same_check AS thresholds_differ
FROM $validated_rules
WHERE config_error IS NULL AND status = 'Active'
WINDOW same_check AS (
    PARTITION BY data_source, data_schema, data_table, data_column, check_kind, check_mode,
        numerator_sql,
        if(check_mode = 'percent', denominator_sql, NULL),
        if(check_kind = 'Variance', process_days, NULL)
    ORDER BY rule_id)
QUALIFY rule_id <> repeats_rule_id

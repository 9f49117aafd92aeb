SELECT rule_id, numerator_result, denominator_result, rule_result, result_rag, error_code
FROM $rule_outcomes
WHERE config_error IS NULL AND check_kind = 'P2P' AND check_mode = 'count'

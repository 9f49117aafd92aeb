SELECT DISTINCT rule_id, definitions, config_error AS error_code FROM $validated_rules

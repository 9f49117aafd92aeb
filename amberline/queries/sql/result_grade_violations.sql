SELECT 'rule_' || lower(result_rag) AS check_name,
       rule_id, execution_id, snapshot_date, rule_result, amber_threshold, red_threshold
FROM rule_results
WHERE NOT CASE result_rag
    WHEN 'Green' THEN rule_result < amber_threshold AND rule_result < red_threshold
    WHEN 'Amber' THEN rule_result >= amber_threshold AND rule_result < red_threshold
    WHEN 'Red' THEN rule_result >= red_threshold END

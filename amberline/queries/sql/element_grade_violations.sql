SELECT 'element_' || lower(data_element_rag) AS check_name,
       snapshot_date, data_schema, data_table, data_column,
       green_rules, amber_rules, red_rules, total_rules
FROM element_health
WHERE NOT CASE data_element_rag
    WHEN 'Green' THEN green_rules = total_rules
    WHEN 'Amber' THEN red_rules = 0 AND amber_rules <> 0
    WHEN 'Red' THEN red_rules <> 0 END

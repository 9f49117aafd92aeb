WITH ids AS (SELECT DISTINCT rule_id, [data_schema, data_table] AS name FROM $normalize_rules),
processed AS (SELECT [data_schema, data_table] AS wanted FROM $processed_tables),
figures AS (
    SELECT wanted,
           (SELECT count(*) FROM $normalize_rules
            WHERE status = 'Active' AND [data_schema, data_table] = wanted) AS active_rules,
           (SELECT count(*) FROM $current_statuses JOIN ids USING (rule_id)
            WHERE name = wanted) AS statuses,
           (SELECT count(*) FROM $current_statuses JOIN ids USING (rule_id)
            WHERE name = wanted AND is_successful = 'Y') AS successes,
           (SELECT count(*) FROM $current_results JOIN ids USING (rule_id)
            WHERE name = wanted) AS results,
           (SELECT coalesce(sum(total_rules), 0)::BIGINT FROM $current_element_health
            WHERE [data_schema, data_table] = wanted)
               + (SELECT coalesce(sum(tl_total_rules), 0)::BIGINT FROM $current_table_health
                  WHERE [data_schema, data_table] = wanted) AS health_rules
    FROM processed)
SELECT wanted[1] AS data_schema, wanted[2] AS data_table, * EXCLUDE (wanted),
       active_rules = statuses AND successes = results AND results = health_rules AS is_match
FROM figures

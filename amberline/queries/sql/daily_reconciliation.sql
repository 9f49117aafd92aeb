WITH verdicts(check_name, left_count, right_count, listing_is_empty) AS (
    SELECT 'refreshed_processed',
           (SELECT count(*) FROM $refreshed_tables), (SELECT count(*) FROM $processed_tables),
           NOT EXISTS $refresh_mismatch_listing
    UNION ALL SELECT 'element_coverage',
           (SELECT count(*) FROM $current_element_health),
           (SELECT count(DISTINCT [data_source, data_schema, data_table, data_column])
            FROM $normalize_rules SEMI JOIN $current_statuses USING (rule_id)
            WHERE status = 'Active' AND data_column IS NOT NULL),
           NOT EXISTS $element_coverage_listing
    UNION ALL SELECT 'table_coverage',
           (SELECT count(*) FROM $current_table_health),
           (SELECT count(DISTINCT [data_source, data_schema, data_table])
            FROM $normalize_rules SEMI JOIN $current_statuses USING (rule_id)),
           NOT EXISTS $table_coverage_listing
    UNION ALL SELECT 'defined_executed',
           (SELECT count(*) FILTER (status = 'Active')
            FROM $normalize_rules JOIN $processed_tables USING (data_schema, data_table)),
           (SELECT count(*) FROM $current_statuses), NULL
    UNION ALL SELECT 'successful_logged',
           (SELECT count(*) FROM $current_statuses WHERE is_successful = 'Y'),
           (SELECT count(*) FROM $current_results), NULL
    UNION ALL SELECT 'rule_totals',
           (SELECT coalesce(sum(tl_total_rules), 0) FROM $current_table_health)
               + (SELECT coalesce(sum(total_rules), 0) FROM $current_element_health),
           (SELECT count(*) FROM $current_results), NULL)
SELECT check_name, left_count::BIGINT AS left_count, right_count,
       coalesce(listing_is_empty, left_count = right_count) AS is_match
FROM verdicts

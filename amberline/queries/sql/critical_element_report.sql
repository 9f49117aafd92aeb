WITH newest AS (
    SELECT DISTINCT ON (rule_id) rule_id, result_rag
    FROM rule_results
    WHERE is_latest_snapshot_flag = 'Y'
    ORDER BY snapshot_date DESC, execution_start DESC, execution_id DESC)
SELECT cde_id,
       count(DISTINCT [data_schema, data_table]) AS table_count,
       count(*) AS rule_count,
       count(*) FILTER (result_rag = 'Red') AS red_rules,
       count(*) FILTER (result_rag = 'Amber') AS amber_rules,
       count(*) FILTER (result_rag = 'Green') AS green_rules,
       rule_count - red_rules - amber_rules - green_rules AS ungraded_rules,
       CASE WHEN red_rules > 0 THEN 'Red' WHEN amber_rules > 0 THEN 'Amber'
            WHEN green_rules > 0 THEN 'Green' END AS health
FROM $unambiguous_rules LEFT JOIN newest USING (rule_id)
WHERE status = 'Active' AND cde_flag = 'Y' AND cde_id IS NOT NULL
GROUP BY cde_id

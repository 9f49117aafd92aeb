WITH assets AS (
    SELECT DISTINCT rule_id, asset_id AS pde_id, data_source, data_schema, data_table, data_column
    FROM $pending_rules)
SELECT snapshot_date, pde_id, data_source, data_schema, data_table, data_column,
       count(*) FILTER (result_rag = 'Green') AS green_rules,
       count(*) FILTER (result_rag = 'Amber') AS amber_rules,
       count(*) FILTER (result_rag = 'Red') AS red_rules,
       count(*) AS total_rules,
       'Y' AS is_latest_snapshot,
       CASE WHEN red_rules > 0 THEN 'Red' WHEN amber_rules > 0 THEN 'Amber' ELSE 'Green' END
           AS data_element_rag
FROM rule_results JOIN assets USING (rule_id)
WHERE rule_level = 'Data Element' AND is_latest_snapshot_flag = 'Y'
GROUP BY snapshot_date, pde_id, data_source, data_schema, data_table, data_column

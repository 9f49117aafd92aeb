SELECT snapshot_date, asset_id AS pde_id, data_source, data_schema, data_table, data_column,
       count(*) FILTER (result_rag = 'Green') AS green_rules,
       count(*) FILTER (result_rag = 'Amber') AS amber_rules,
       count(*) FILTER (result_rag = 'Red') AS red_rules,
       count(*) AS total_rules,
       CASE WHEN red_rules > 0 THEN 'Red' WHEN amber_rules > 0 THEN 'Amber' ELSE 'Green' END
           AS data_element_rag
FROM $daily_results AS kept JOIN $unambiguous_rules AS r USING (rule_id)
WHERE kept.rule_level = 'Data Element' AND NOT EXISTS (
    FROM element_health AS h
    WHERE h.snapshot_date = kept.snapshot_date
      AND h.data_schema IS NOT DISTINCT FROM r.data_schema AND h.data_table = r.data_table)
GROUP BY snapshot_date, asset_id, data_source, data_schema, data_table, data_column

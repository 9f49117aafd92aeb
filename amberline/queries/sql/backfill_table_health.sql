WITH lost AS (
    SELECT data_source, data_schema, data_table, snapshot_date,
           kept.rule_level = 'Table' AS is_load,
           if(result_rag IN ('Red', 'Amber'), result_rag, 'Green') AS rag,
           list_position(['Red', 'Amber', 'Green'], rag) AS place
    FROM $daily_results AS kept JOIN $unambiguous_rules AS r USING (rule_id)
    WHERE kept.rule_level IN ('Data Element', 'Table') AND NOT EXISTS (
        FROM table_health AS h
        WHERE h.snapshot_date = kept.snapshot_date
          AND h.data_schema IS NOT DISTINCT FROM r.data_schema AND h.data_table = r.data_table))
SELECT data_source, data_schema, data_table, snapshot_date,
       arg_min(rag, place) FILTER (NOT is_load) AS data_element_table_health,
       arg_min(rag, place) FILTER (is_load) AS table_load_health,
       nullif(count(*) FILTER (is_load), 0) AS tl_total_rules,
       arg_min(rag, place) AS overall_table_health
FROM lost
GROUP BY ALL

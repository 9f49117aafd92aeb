SELECT data_schema, data_table,
       count(*) FILTER (result_rag = 'Red') AS red_rules,
       count(*) FILTER (result_rag = 'Amber') AS amber_rules,
       count(*) FILTER (result_rag = 'Green') AS green_rules,
       count(DISTINCT [rule_id]) FILTER (error_code IS NOT NULL) AS failed_rules,
       CASE WHEN red_rules > 0 THEN 'Red' WHEN amber_rules > 0 THEN 'Amber'
            WHEN green_rules > 0 THEN 'Green' END AS overall_table_health
FROM $rule_outcomes
GROUP BY data_schema, data_table

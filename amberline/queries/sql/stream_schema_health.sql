SELECT data_schema, snapshot_date,
       count(*) AS results,
       count(*) FILTER (result_rag = 'Amber') AS amber_results,
       count(*) FILTER (result_rag = 'Red') AS red_results,
       CASE WHEN red_results > 0 THEN 'Red' WHEN amber_results > 0 THEN 'Amber' ELSE 'Green' END
           AS health
FROM (SELECT DISTINCT * FROM rule_results)
LEFT JOIN (SELECT DISTINCT rule_id, data_schema FROM $normalize_rules) USING (rule_id)
GROUP BY data_schema, snapshot_date

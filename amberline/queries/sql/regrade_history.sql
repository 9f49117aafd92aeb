SELECT rule_id, result_rag AS stored_rag,
       CASE WHEN rule_result >= red THEN 'Red' WHEN rule_result >= amber THEN 'Amber'
            ELSE 'Green' END AS new_rag,
       count(*) AS results, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM (SELECT DISTINCT * FROM rule_results) JOIN $validated_rules USING (rule_id)
WHERE config_error IS NULL AND stored_rag <> new_rag
GROUP BY ALL

SELECT date_trunc('week', snapshot_date)::DATE AS week_start, data_source,
       lower(r.dq_dimension) AS dq_dimension,
       count(*) AS results,
       count(*) FILTER (result_rag = 'Green') AS green_results,
       count(*) FILTER (result_rag = 'Amber') AS amber_results,
       count(*) FILTER (result_rag = 'Red') AS red_results,
       green_results / results AS green_share
FROM $daily_results JOIN $unambiguous_rules AS r USING (rule_id)
GROUP BY week_start, data_source, lower(r.dq_dimension)

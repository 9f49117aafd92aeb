SELECT execution_id, rule_id, snapshot_date,
       count(*) FILTER (is_successful = 'Y') AS successes,
       count(*) FILTER (is_successful <> 'Y') AS failures,
       count(result_rag) AS results,
       CASE WHEN successes + failures = 0 THEN 'no_status'
            WHEN successes > 0 AND results = 0 THEN 'no_result'
            WHEN results > 0 AND successes = 0 THEN 'result_of_failure'
            WHEN successes + failures > 1 OR results > 1 THEN 'logged_twice' END AS problem
FROM (FROM execution_status UNION ALL BY NAME FROM rule_results)
GROUP BY execution_id, rule_id, snapshot_date
HAVING problem IS NOT NULL

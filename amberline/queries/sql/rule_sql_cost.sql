WITH costs AS (
    SELECT numerator_sql, denominator_sql,
           count(DISTINCT rule_id) AS rule_count,
           count(*) AS executions,
           sum(execution_duration_seconds) AS total_seconds,
           max(execution_duration_seconds) AS max_seconds
    FROM (SELECT DISTINCT * FROM rule_results) JOIN $unambiguous_rules USING (rule_id)
    GROUP BY ALL)
SELECT *, total_seconds / nullif(sum(total_seconds) OVER (), 0) AS time_share FROM costs

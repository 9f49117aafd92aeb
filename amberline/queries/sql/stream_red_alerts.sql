WITH streaks AS (
    SELECT *, row_number() OVER newest_first AS age
    FROM (SELECT DISTINCT * FROM rule_results)
    WINDOW newest_first AS (
        PARTITION BY rule_id ORDER BY snapshot_date DESC, execution_start DESC, execution_id DESC)
    QUALIFY bool_and(result_rag = 'Red') OVER newest_first)
SELECT rule_id, min(snapshot_date) AS red_since, max(snapshot_date) AS last_date,
       count(*) AS red_results, max(rule_result) FILTER (age = 1) AS last_result
FROM streaks
GROUP BY rule_id

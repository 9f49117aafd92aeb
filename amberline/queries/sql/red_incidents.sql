WITH kept AS $daily_results,
reds AS (
    SELECT *, (SELECT min(later.snapshot_date) FROM kept AS later
               WHERE later.rule_id = kept.rule_id AND later.snapshot_date > kept.snapshot_date
                 AND later.result_rag <> 'Red') AS recovered_on
    FROM kept
    WHERE result_rag = 'Red')
SELECT rule_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS red_results, max(rule_result) AS peak_result,
       recovered_on, recovered_on - first_date AS days_to_recover
FROM reds
GROUP BY rule_id, recovered_on

WITH figures(snapshot_date, success, result, in_health) AS (
    SELECT snapshot_date, if(is_successful = 'Y', 1, 0), 0, 0 FROM execution_status
    UNION ALL SELECT snapshot_date, 0, 1, 0 FROM rule_results
    UNION ALL SELECT snapshot_date, 0, 0, total_rules FROM element_health
    UNION ALL SELECT snapshot_date, 0, 0, coalesce(tl_total_rules, 0) FROM table_health)
SELECT snapshot_date,
       sum(success)::BIGINT AS successes,
       sum(result)::BIGINT AS results,
       sum(in_health)::BIGINT AS health_rules,
       results - successes AS logged_gap,
       health_rules - results AS health_gap
FROM figures
GROUP BY snapshot_date

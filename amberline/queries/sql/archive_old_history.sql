WITH results AS (
    SELECT *, snapshot_date < '2024-01-01' AND is_latest_snapshot_flag = 'N' AND NOT EXISTS (
        FROM $recent_history AS needed
        WHERE (needed.rule_id, needed.execution_id, needed.execution_start)
            = (r.rule_id, r.execution_id, r.execution_start)) AS moves
    FROM rule_results AS r),
judged AS (
    SELECT 'rule_results' AS history_table, snapshot_date, moves FROM results
    UNION ALL
    SELECT 'execution_status', snapshot_date,
           snapshot_date < '2024-01-01' AND is_latest_snapshot_flag = 'N' AND NOT EXISTS (
               FROM results AS r
               WHERE NOT r.moves AND r.execution_id = s.execution_id AND r.rule_id = s.rule_id
                   AND r.snapshot_date = s.snapshot_date)
    FROM execution_status AS s
    UNION ALL
    SELECT 'element_health', snapshot_date,
           snapshot_date < '2024-01-01' AND is_latest_snapshot = 'N'
    FROM element_health
    UNION ALL
    SELECT 'table_health', snapshot_date, snapshot_date < '2024-01-01' AND is_latest_snapshot = 'N'
    FROM table_health)
SELECT history_table, snapshot_date,
       count(*) FILTER (NOT moves) AS live_rows, count(*) FILTER (moves) AS archived_rows
FROM judged
GROUP BY ALL

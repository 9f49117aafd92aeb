WITH ids AS (SELECT rule_id FROM $pending_rules),
names AS (SELECT [data_schema, data_table] AS name FROM $pending_tables),
stored(history_table, snapshot_date, flag, is_hit) AS (
    SELECT 'rule_results', snapshot_date, is_latest_snapshot_flag,
           EXISTS (FROM ids WHERE ids.rule_id = h.rule_id) FROM rule_results AS h
    UNION ALL SELECT 'execution_status', snapshot_date, is_latest_snapshot_flag,
           EXISTS (FROM ids WHERE ids.rule_id = h.rule_id) FROM execution_status AS h
    UNION ALL SELECT 'element_health', snapshot_date, is_latest_snapshot,
           EXISTS (FROM names WHERE name = [data_schema, data_table]) FROM element_health
    UNION ALL SELECT 'table_health', snapshot_date, is_latest_snapshot,
           EXISTS (FROM names WHERE name = [data_schema, data_table]) FROM table_health)
SELECT history_table, snapshot_date,
       count(*) AS total_rows,
       count(*) FILTER (is_hit AND flag <> 'N') AS expired_rows,
       count(*) FILTER (NOT is_hit AND flag = 'Y') AS latest_rows
FROM stored
GROUP BY ALL

WITH owners AS (SELECT rule_id, [data_schema, data_table] AS name FROM $unambiguous_rules),
last_days AS (
    SELECT name, max(snapshot_date) AS last_day
    FROM (SELECT rule_id, snapshot_date FROM rule_results
          UNION SELECT rule_id, snapshot_date FROM execution_status)
    JOIN owners USING (rule_id)
    GROUP BY name),
judged AS (
    SELECT rule_id, execution_id, snapshot_date, is_latest_snapshot_flag AS old_flag,
           if(snapshot_date = last_day
              AND execution_start = max(execution_start) OVER (PARTITION BY rule_id, snapshot_date),
              'Y', 'N') AS new_flag
    FROM rule_results JOIN owners USING (rule_id) JOIN last_days USING (name))
SELECT * FROM judged WHERE old_flag <> new_flag

WITH statuses AS (
    SELECT *, max(if(is_successful = 'Y', snapshot_date, NULL)) OVER (PARTITION BY rule_id)
        AS last_success
    FROM execution_status),
failing AS (
    SELECT rule_id, data_schema, data_table, last_success,
           min(snapshot_date) AS failing_since, count(DISTINCT snapshot_date) AS failed_days
    FROM statuses JOIN $unambiguous_rules USING (rule_id)
    WHERE status = 'Active' AND is_successful = 'N' AND coalesce(snapshot_date > last_success, true)
    GROUP BY ALL)
SELECT *, (SELECT bool_and(overall_table_health = 'Green') FROM table_health AS h
           WHERE is_latest_snapshot = 'Y' AND h.data_schema = failing.data_schema
             AND h.data_table = failing.data_table) IS TRUE AS looks_green
FROM failing

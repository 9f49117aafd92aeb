-- All columns but error_message, whose wording is free.
SELECT DISTINCT rule_id, DATE '2024-01-30' AS snapshot_date, 'Y' AS is_latest_snapshot_flag,
       if(error_code IS NULL, 'Y', 'N') AS is_successful, error_code
FROM $rule_outcomes SEMI JOIN $pending_tables USING (data_schema, data_table)

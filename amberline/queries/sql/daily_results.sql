-- Each rule's last result of each day.
SELECT * FROM rule_results
QUALIFY row_number() OVER (
    PARTITION BY rule_id, snapshot_date ORDER BY execution_start DESC, execution_id DESC) = 1

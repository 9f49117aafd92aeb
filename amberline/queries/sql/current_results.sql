SELECT * FROM rule_results WHERE snapshot_date = '2024-01-30' AND is_latest_snapshot_flag = 'Y'

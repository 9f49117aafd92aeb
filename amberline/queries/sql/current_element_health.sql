SELECT * FROM element_health WHERE snapshot_date = '2024-01-30' AND is_latest_snapshot = 'Y'

SELECT data_schema, data_table, as_of_date, snapshot_date, health AS overall_table_health,
       as_of_date - snapshot_date AS age_days
FROM $daily_table_grades
JOIN (SELECT DATE '2024-01-01' + n::INT AS as_of_date FROM range(30) AS days(n))
    ON snapshot_date <= as_of_date
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY data_schema, data_table, as_of_date)

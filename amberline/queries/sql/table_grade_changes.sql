SELECT data_schema, data_table, snapshot_date,
       lag(snapshot_date) OVER in_order AS previous_date,
       lag(health) OVER in_order AS previous_health,
       health,
       if(place < lag(place) OVER in_order, 'worse', 'better') AS direction
FROM $daily_table_grades
WINDOW in_order AS (PARTITION BY data_schema, data_table ORDER BY snapshot_date)
QUALIFY health <> previous_health

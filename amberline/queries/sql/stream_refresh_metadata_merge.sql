WITH known AS (
    SELECT data_schema AS dataset_id, data_table AS table_name,
           bool_or(refreshed_today_flag = 'Y') IS TRUE AS was_flagged
    FROM $tracked_tables
    GROUP BY ALL),
events AS (
    SELECT trim(dataset_id, $white_space) AS dataset_id,
           trim(table_name, $white_space) AS table_name, event_id, refreshed_at
    FROM refresh_events
    WHERE dataset_id IS NOT NULL AND table_name IS NOT NULL),
noticed AS (
    SELECT dataset_id, table_name,
           bool_or(refreshed_at::DATE = '2024-01-30') AS is_fresh,
           last(event_id ORDER BY refreshed_at, event_id) AS last_event_id,
           max(refreshed_at)::DATE AS last_refresh_date
    FROM events
    GROUP BY ALL)
SELECT dataset_id, table_name, if(was_flagged OR is_fresh, 'Y', 'N') AS refreshed_today_flag,
       last_event_id, last_refresh_date, was_flagged IS NULL AS is_new
FROM known FULL JOIN noticed USING (dataset_id, table_name)

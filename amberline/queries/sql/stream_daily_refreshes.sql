SELECT dataset_id, table_name, refreshed_at::DATE AS refresh_date,
       count(*) AS refreshes,
       first(event_id ORDER BY refreshed_at, event_id) AS first_event_id,
       count(*) FILTER (received_at > refreshed_at + INTERVAL 1 HOUR) AS late_notices
FROM (SELECT DISTINCT * FROM refresh_events)
WHERE dataset_id IS NOT NULL AND table_name IS NOT NULL
GROUP BY ALL

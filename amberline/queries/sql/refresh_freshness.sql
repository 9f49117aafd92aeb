WITH days AS (
    SELECT DISTINCT trim(dataset_id, $white_space) AS data_schema,
           trim(table_name, $white_space) AS data_table, refreshed_at::DATE AS day
    FROM refresh_events
    WHERE dataset_id IS NOT NULL AND table_name IS NOT NULL AND day <= '2024-01-30'),
rhythms AS (
    SELECT data_schema, data_table, count(*) AS refresh_days, max(day) AS last_refresh_date,
           DATE '2024-01-30' - max(day) AS silent_days,
           quantile_disc(gap, 0.5) AS usual_gap_days, quantile_disc(gap, 0.9) AS long_gap_days
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY data_schema, data_table ORDER BY day) AS gap
          FROM days)
    GROUP BY data_schema, data_table)
SELECT *,
       CASE WHEN refresh_days < 3 THEN NULL
            WHEN silent_days > long_gap_days THEN 'Red'
            WHEN silent_days > usual_gap_days THEN 'Amber'
            ELSE 'Green' END AS freshness,
       (SELECT ['Red', 'Amber', 'Green'][
            min(list_position(['Red', 'Amber', 'Green'], overall_table_health))]
        FROM table_health AS h
        WHERE is_latest_snapshot = 'Y' AND h.data_schema = rhythms.data_schema
          AND h.data_table = rhythms.data_table) AS shown_health
FROM rhythms

WITH tallied AS (
    SELECT data_source, data_schema, data_table,
           count(DISTINCT snapshot_date) FILTER (overall_table_health = 'Red') AS red_days,
           count(DISTINCT snapshot_date) AS checked_days,
           max(snapshot_date) FILTER (overall_table_health = 'Red') AS last_red_date
    FROM table_health
    GROUP BY ALL)
SELECT data_source,
       row_number() OVER (
           PARTITION BY data_source
           ORDER BY red_days DESC, checked_days, data_schema NULLS FIRST, data_table) AS place,
       * EXCLUDE (data_source)
FROM tallied
WHERE red_days > 0
QUALIFY place <= 10

WITH catalogued AS (
    SELECT rule_id, [data_source, data_schema, data_table] AS names, data_column, asset_id
    FROM $pending_rules),
of_columns AS (
    SELECT [data_source, data_schema, data_table] AS names, max(snapshot_date) AS newest,
           CASE WHEN bool_or(lower(data_element_rag) = 'red') THEN 'Red'
                WHEN bool_or(lower(data_element_rag) = 'amber') THEN 'Amber'
                ELSE 'Green' END AS by_columns
    FROM element_health SEMI JOIN $pending_tables USING (data_schema, data_table)
    WHERE is_latest_snapshot = 'Y'
    GROUP BY names),
of_loads AS (
    SELECT names, snapshot_date AS loaded,
           count(*) FILTER (result_rag = 'Green') AS tl_green_rules,
           count(*) FILTER (result_rag = 'Amber') AS tl_amber_rules,
           count(*) FILTER (result_rag = 'Red') AS tl_red_rules,
           count(*) AS tl_total_rules,
           CASE WHEN tl_red_rules > 0 THEN 'Red' WHEN tl_amber_rules > 0 THEN 'Amber'
                ELSE 'Green' END AS by_load
    FROM rule_results JOIN (SELECT DISTINCT rule_id, names FROM catalogued) USING (rule_id)
    WHERE rule_level = 'Table' AND is_latest_snapshot_flag = 'Y'
    GROUP BY names, loaded),
sides AS (SELECT * FROM of_columns FULL JOIN of_loads USING (names))
SELECT names[1] AS data_source, names[2] AS data_schema, names[3] AS data_table,
       coalesce(newest, loaded) AS snapshot_date,
       by_columns AS data_element_table_health, by_load AS table_load_health,
       tl_green_rules, tl_amber_rules, tl_red_rules, tl_total_rules,
       'Y' AS is_latest_snapshot,
       CASE WHEN 'Red' IN (by_columns, by_load) THEN 'Red'
            WHEN 'Amber' IN (by_columns, by_load) THEN 'Amber'
            ELSE 'Green' END AS overall_table_health,
       (SELECT min(asset_id) FROM catalogued
        WHERE catalogued.names = sides.names AND data_column IS NULL) AS table_id
FROM sides

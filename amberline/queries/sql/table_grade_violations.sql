WITH graded AS (
    SELECT *, coalesce(data_element_table_health, 'Green') AS e,
           table_load_health AS l, overall_table_health AS o
    FROM table_health),
tested AS (
    SELECT data_source, data_schema, data_table, snapshot_date,
           l IS NULL AND e <> o AS table_no_load,
           l = 'Green' AND tl_green_rules <> tl_total_rules AS load_green,
           l = 'Amber' AND (tl_red_rules <> 0 OR tl_amber_rules = 0) AS load_amber,
           l = 'Red' AND tl_red_rules = 0 AS load_red,
           o = 'Green' AND l IS NOT NULL AND (e <> 'Green' OR l <> 'Green') AS overall_green,
           o = 'Amber' AND e <> 'Amber' AND l <> 'Amber' AS overall_amber_source,
           o = 'Amber' AND (e = 'Red' OR l = 'Red') AS overall_amber_no_red,
           o = 'Red' AND e <> 'Red' AND l <> 'Red' AS overall_red
    FROM graded)
SELECT check_name, data_source, data_schema, data_table, snapshot_date
FROM (UNPIVOT tested ON COLUMNS('^(table|load|overall)_') INTO NAME check_name VALUE is_broken)
WHERE is_broken

WITH latest AS (
    SELECT *, lower(data_element_rag) AS rag FROM element_health WHERE is_latest_snapshot = 'Y'),
levels AS (
    SELECT 'schema' AS rollup_level, data_source, data_schema, rag FROM latest
    UNION ALL SELECT 'source', data_source, NULL, rag FROM latest
    UNION ALL SELECT 'all', NULL, NULL, rag FROM latest)
SELECT rollup_level, data_source, data_schema,
       count(*) FILTER (rag = 'red') AS red_elements,
       count(*) FILTER (rag = 'amber') AS amber_elements,
       count(*) - red_elements - amber_elements AS green_elements,
       CASE WHEN red_elements > 0 THEN 'Red' WHEN amber_elements > 0 THEN 'Amber' ELSE 'Green' END
           AS health
FROM levels
GROUP BY rollup_level, data_source, data_schema

WITH executed AS (
    SELECT DISTINCT [data_source, data_schema, data_table] AS names, true AS ran
    FROM $normalize_rules SEMI JOIN $current_statuses USING (rule_id)),
graded AS (
    SELECT [data_source, data_schema, data_table] AS names, count(*) AS found
    FROM $current_table_health
    GROUP BY names)
SELECT names[1] AS data_source, names[2] AS data_schema, names[3] AS data_table,
       coalesce(found, 0) AS health_rows, ran IS TRUE AS is_executed
FROM executed FULL JOIN graded USING (names)
WHERE NOT (is_executed AND health_rows = 1)

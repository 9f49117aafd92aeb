WITH checks AS (
    SELECT unnest([
        'rule_green', 'rule_amber', 'rule_red', 'element_green', 'element_amber', 'element_red',
        'table_no_load', 'load_green', 'load_amber', 'load_red',
        'overall_green', 'overall_amber_source', 'overall_amber_no_red', 'overall_red'
    ]) AS check_name),
listed AS (
    FROM $result_grade_violations
    UNION ALL BY NAME FROM $element_grade_violations
    UNION ALL BY NAME FROM $table_grade_violations)
SELECT check_name, count(snapshot_date) AS violations, violations = 0 AS passed
FROM checks LEFT JOIN listed USING (check_name)
GROUP BY check_name

-- The active catalog rows with their metrics. One statement can't run the SQL found in a table, so
-- this needs a table metric_values(sql, outcome, value) that says what each text gives.
SELECT r.*,
       top.value AS n, coalesce(top.outcome, 'NO_SQL') AS n_outcome,
       bottom.value AS d, coalesce(bottom.outcome, 'NO_SQL') AS d_outcome
FROM $validated_rules AS r
LEFT JOIN metric_values AS top ON top.sql = r.numerator_sql
LEFT JOIN metric_values AS bottom ON bottom.sql = r.denominator_sql
WHERE status = 'Active'

WITH recomputed AS (
    SELECT rule_id, execution_id, snapshot_date, rule_result,
           round_even(100 * CASE check_kind
               WHEN 'Standard' THEN 100 * (n / nullif(d, 0))
               WHEN 'Variance' THEN (100 * abs(n - d)) / nullif(d, 0)
               ELSE 100 * (d / nullif(n, 0)) END, 0) / 100 AS expected_result
    FROM (SELECT *, numerator_result AS n, denominator_result AS d FROM rule_results)
    JOIN $unambiguous_rules USING (rule_id)
    WHERE d IS NOT NULL)
SELECT * FROM recomputed
WHERE expected_result IS NULL OR rule_result IS NULL OR abs(expected_result - rule_result) > 0.001

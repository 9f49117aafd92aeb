WITH ranked AS (
    SELECT rule_id, numerator_result, row_number() OVER (
        PARTITION BY rule_id ORDER BY snapshot_date DESC, execution_start DESC, execution_id DESC
    ) AS age
    FROM rule_results)
SELECT rule_id, process_days,
       count(age) AS history_rows,
       count(age) < process_days AS warming_up,
       if(count(age) < process_days, NULL,
          round_even(avg(numerator_result) FILTER (age <= process_days) * 100, 0) / 100) AS baseline
FROM $variance_rules LEFT JOIN ranked USING (rule_id)
GROUP BY rule_id, process_days

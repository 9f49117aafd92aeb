-- Every active catalog row with the outcome of its check.
WITH judged AS (
    SELECT r.*, warming_up, baseline,
           CASE WHEN config_error IS NOT NULL THEN config_error
                WHEN n_outcome = 'NULL_VALUE' THEN 'NULL_NUMERATOR'
                WHEN n_outcome <> 'OK' THEN replace(n_outcome, 'NO_SQL', 'SQL_ERROR')
                WHEN check_mode = 'count' OR warming_up THEN NULL
                WHEN check_kind = 'Variance' THEN
                    CASE WHEN baseline IS NULL THEN 'NULL_BASELINE'
                         WHEN baseline = 0 THEN 'ZERO_BASELINE' END
                WHEN check_kind = 'P2P' AND n = 0 THEN 'ZERO_NUMERATOR'
                WHEN d_outcome = 'NULL_VALUE' THEN 'NULL_DENOMINATOR'
                WHEN d_outcome <> 'OK' THEN d_outcome
                WHEN check_kind = 'Standard' AND d = 0 THEN 'ZERO_DENOMINATOR' END AS error_code
    FROM $measured_rules AS r LEFT JOIN $variance_baseline USING (rule_id)),
computed AS (
    SELECT *,
           if(error_code IS NULL, n, NULL) AS numerator_result,
           CASE WHEN error_code IS NOT NULL OR check_mode = 'count' THEN NULL
                WHEN check_kind = 'Variance' THEN baseline
                ELSE d END AS denominator_result,
           CASE WHEN error_code IS NOT NULL THEN NULL
                WHEN check_mode = 'count' THEN n
                ELSE round_even(100 * CASE check_kind
                    WHEN 'Standard' THEN 100 * (n / d)
                    WHEN 'P2P' THEN 100 * (d / n)
                    ELSE (100 * abs(n - baseline)) / baseline END, 0) / 100 END AS rule_result
    FROM judged)
SELECT *,
       CASE WHEN error_code IS NOT NULL THEN NULL
            WHEN rule_result >= red THEN 'Red'
            WHEN rule_result >= amber THEN 'Amber'
            ELSE 'Green' END AS result_rag
FROM computed

-- Every catalog row with the first configuration error of its id.
SELECT *,
       CASE WHEN rule_id IS NULL THEN 'NULL_RULE_ID'
            WHEN definitions > 1 THEN 'DUPLICATE_RULE_ID'
            WHEN amber_threshold IS NULL OR red_threshold IS NULL THEN 'NULL_THRESHOLD'
            WHEN amber IS NULL OR red IS NULL THEN 'BAD_THRESHOLD'
            WHEN amber > red THEN 'AMBER_GT_RED'
            WHEN check_kind = 'Variance' THEN if(process_days IS NULL, 'NULL_PROCESS_DAYS', NULL)
            WHEN denominator_sql IS NULL AND (check_kind = 'P2P' OR check_mode = 'percent')
                THEN 'NULL_DENOMINATOR_SQL'
            WHEN threshold_type IS NULL THEN 'NULL_THRESHOLD_TYPE' END AS config_error
FROM $classified_rules

-- Every trimmed catalog row, with its kind of check and the number of rows that have its id.
SELECT *,
       count(*) OVER (PARTITION BY rule_id) AS definitions,
       if(data_column IS NULL, 'Table', 'Data Element') AS rule_level,
       if(rule_behavior IN ('Standard', 'Variance'), rule_behavior, 'P2P') AS check_kind,
       CASE WHEN rule_behavior = 'Variance' OR threshold_type IS NULL THEN NULL
            WHEN lower(threshold_type) = 'count' THEN 'count'
            ELSE 'percent' END AS check_mode,
       try_cast(regexp_extract(amber_threshold, '^[+-]?[0-9]+\z') AS BIGINT) AS amber,
       try_cast(regexp_extract(red_threshold, '^[+-]?[0-9]+\z') AS BIGINT) AS red
FROM $normalize_rules

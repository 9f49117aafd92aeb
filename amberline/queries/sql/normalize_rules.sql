SELECT trim(COLUMNS(* EXCLUDE (process_days, numerator_sql, denominator_sql, padding)), padding),
       process_days, numerator_sql, denominator_sql
FROM (SELECT *, $white_space AS padding FROM rules)

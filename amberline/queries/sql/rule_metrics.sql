SELECT rule_id, n AS numerator, n_outcome AS numerator_outcome,
       d AS denominator, d_outcome AS denominator_outcome
FROM $measured_rules
WHERE rule_id IS NOT NULL AND definitions = 1

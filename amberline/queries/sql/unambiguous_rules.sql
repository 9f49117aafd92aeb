-- The rules whose id is on exactly one catalog row.
SELECT * FROM $classified_rules WHERE rule_id IS NOT NULL AND definitions = 1

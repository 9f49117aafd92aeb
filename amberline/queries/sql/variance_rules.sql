-- The active Variance rules that are well configured.
SELECT * FROM $validated_rules
WHERE config_error IS NULL AND status = 'Active' AND check_kind = 'Variance'

-- The catalog rows of the pending tables, of any status.
SELECT * FROM $classified_rules SEMI JOIN $pending_tables USING (data_schema, data_table)

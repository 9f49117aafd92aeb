SELECT * FROM $waiting_table_summaries SEMI JOIN $pending_tables USING (data_schema, data_table)

SELECT DISTINCT data_schema, data_table FROM $enrolled_tables WHERE table_processed_today = 'Y'

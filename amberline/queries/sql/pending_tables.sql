SELECT DISTINCT data_schema, data_table
FROM table_executions JOIN refresh_metadata ON dataset_id = data_schema AND table_name = data_table
WHERE table_processed_today = 'N' AND refreshed_today_flag = 'Y'

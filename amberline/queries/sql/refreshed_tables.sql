SELECT DISTINCT data_schema, data_table FROM $tracked_tables WHERE refreshed_today_flag = 'Y'

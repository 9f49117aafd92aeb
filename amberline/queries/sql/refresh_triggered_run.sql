SELECT * FROM $waiting_table_summaries
SEMI JOIN refresh_events
    ON dataset_id = data_schema AND table_name = data_table AND refreshed_at::DATE = '2024-01-30'

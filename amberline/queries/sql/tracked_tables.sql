-- The refresh metadata with trimmed, non-null names.
SELECT trim(dataset_id, $white_space) AS data_schema,
       trim(table_name, $white_space) AS data_table,
       refreshed_today_flag
FROM refresh_metadata
WHERE dataset_id IS NOT NULL AND table_name IS NOT NULL

SELECT *, true AS is_refreshed, false AS is_processed
FROM ($refreshed_tables EXCEPT $processed_tables)
UNION ALL
SELECT *, false, true FROM ($processed_tables EXCEPT $refreshed_tables)

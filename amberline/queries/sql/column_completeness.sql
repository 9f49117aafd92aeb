WITH cells AS (
    SELECT 'postings' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM postings)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ledger_entries', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ledger_entries)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'accounts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'branches', * FROM (SELECT COLUMNS(*)::VARCHAR FROM branches)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))),
filled AS (
    SELECT table_name, column_name, count(*) AS filled_rows
    FROM cells WHERE replace(cell, ' ', '') <> '' GROUP BY ALL),
sizes AS (
    SELECT 'postings' AS table_name, count(*) AS total_rows FROM postings
    UNION ALL SELECT 'ledger_entries', count(*) FROM ledger_entries
    UNION ALL SELECT 'accounts', count(*) FROM accounts
    UNION ALL SELECT 'branches', count(*) FROM branches)
SELECT table_name, column_name, total_rows,
       total_rows - coalesce(filled_rows, 0) AS missing_rows,
       round_even(100 * (missing_rows / nullif(total_rows, 0)) * 100, 0) / 100 AS rule_result,
       CASE WHEN rule_result >= 10 THEN 'Red' WHEN rule_result >= 5 THEN 'Amber'
            WHEN rule_result < 5 THEN 'Green' END AS result_rag
FROM sizes
JOIN information_schema.columns USING (table_name)
LEFT JOIN filled USING (table_name, column_name)

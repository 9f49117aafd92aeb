WITH keyed AS (
    SELECT 'postings' AS table_name, posting_id AS key_value,
           count(*) AS row_count, count(DISTINCT postings) AS versions
    FROM postings GROUP BY ALL
    UNION ALL SELECT 'ledger_entries', posting_id,
           count(*), count(DISTINCT (account_id, business_date, amount, currency))
    FROM ledger_entries GROUP BY ALL
    UNION ALL SELECT 'accounts', account_id, count(*), count(DISTINCT accounts)
    FROM accounts GROUP BY ALL)
SELECT *, versions > 1 AS is_conflict FROM keyed WHERE key_value IS NOT NULL AND row_count > 1

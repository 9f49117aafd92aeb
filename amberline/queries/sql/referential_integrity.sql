WITH children(child_column, value, is_known) AS (
    SELECT 'postings.account_id', account_id, account_id IN (SELECT account_id FROM accounts)
    FROM postings
    UNION ALL SELECT 'ledger_entries.account_id', account_id,
           account_id IN (SELECT account_id FROM accounts) FROM ledger_entries
    UNION ALL SELECT 'accounts.parent_account_id', parent_account_id,
           parent_account_id IN (SELECT account_id FROM accounts) FROM accounts
    UNION ALL SELECT 'ledger_entries.posting_id', posting_id,
           posting_id IN (SELECT posting_id FROM postings) FROM ledger_entries
    UNION ALL SELECT 'accounts.branch_id', branch_id,
           branch_id IN (SELECT branch_id FROM branches) FROM accounts
    UNION ALL SELECT unnest([
           'postings.account_id', 'ledger_entries.account_id', 'accounts.parent_account_id',
           'ledger_entries.posting_id', 'accounts.branch_id']), NULL, NULL)
SELECT child_column,
       count(value) AS checked_rows,
       count(value) FILTER (NOT is_known) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT is_known) AS orphan_keys,
       round_even(100 * (orphan_rows / nullif(checked_rows, 0)) * 100, 0) / 100 AS rule_result,
       CASE WHEN rule_result >= 5 THEN 'Red' WHEN rule_result >= 1 THEN 'Amber'
            WHEN rule_result < 1 THEN 'Green' END AS result_rag
FROM children
GROUP BY child_column

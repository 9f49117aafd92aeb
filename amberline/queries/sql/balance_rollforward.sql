WITH counted AS (
    SELECT DISTINCT ON (posting_id) account_id, amount
    FROM postings
    ORDER BY loaded_at DESC, amount DESC NULLS LAST, account_id DESC NULLS LAST)
SELECT account_id, opening_balance, closing_balance,
       coalesce(sum(amount), 0) AS movement,
       closing_balance::DECIMAL(38, 2) - opening_balance - movement AS gap
FROM (SELECT DISTINCT account_id, opening_balance, closing_balance FROM accounts)
LEFT JOIN counted USING (account_id)
GROUP BY account_id, opening_balance, closing_balance
HAVING gap <> 0

WITH tested AS (
    SELECT posting_id, account_id, amount, currency, concat_ws(',',
        if(account_id IS NULL, 'no_account', NULL),
        if(account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts),
           'unknown_account', NULL),
        if(business_date IS NULL, 'no_date', NULL),
        if(amount <> 0, NULL, 'no_amount'),
        if(currency IN ('USD', 'EUR', 'GBP', 'CAD', 'JPY'), NULL, 'bad_currency')) AS reasons
    FROM postings)
SELECT * FROM tested WHERE reasons <> ''

WITH newest AS (
    SELECT * FROM postings QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY posting_id)),
copied AS (
    SELECT posting_id, account_id, business_date, amount, currency FROM newest
    INTERSECT SELECT posting_id, account_id, business_date, amount, currency FROM ledger_entries),
counted AS (
    SELECT posting_id, count(loaded_at) AS source_rows, count(entry_id) AS target_rows
    FROM (FROM postings UNION ALL BY NAME FROM ledger_entries)
    WHERE posting_id IS NOT NULL
    GROUP BY posting_id),
judged AS (
    SELECT *, CASE WHEN target_rows = 0 THEN 'not_booked'
                   WHEN source_rows = 0 THEN 'no_source'
                   WHEN target_rows > 1 THEN 'booked_twice'
                   WHEN posting_id NOT IN (SELECT posting_id FROM copied) THEN 'differs'
              END AS problem
    FROM counted)
SELECT * FROM judged WHERE problem IS NOT NULL

SELECT DISTINCT posting_id, posted_at
FROM postings
WHERE NOT EXISTS (
    FROM ledger_entries AS entries
    WHERE entries.posting_id = postings.posting_id
      AND booked_at BETWEEN posted_at AND posted_at + INTERVAL 24 HOUR)

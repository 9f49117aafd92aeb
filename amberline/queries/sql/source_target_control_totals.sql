SELECT business_date, currency,
       count(loaded_at) AS source_rows,
       count(entry_id) AS target_rows,
       coalesce(sum(amount) FILTER (entry_id IS NULL), 0) AS source_amount,
       coalesce(sum(amount) FILTER (entry_id IS NOT NULL), 0) AS target_amount,
       target_amount - source_amount AS amount_gap,
       round_even(100 * (abs(target_rows - source_rows) / nullif(source_rows, 0)) * 100, 0) / 100
           AS rule_result,
       CASE WHEN rule_result >= 5 THEN 'Red' WHEN rule_result >= 1 THEN 'Amber'
            WHEN rule_result < 1 THEN 'Green' END AS result_rag
FROM (FROM postings UNION ALL BY NAME FROM ledger_entries)
GROUP BY business_date, currency

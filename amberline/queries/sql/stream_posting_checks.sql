SELECT posted_at::DATE AS posted_date, channel,
       count(*) AS row_count,
       count(*) FILTER (
           account_id IS NULL OR business_date IS NULL OR amount IS NULL OR currency IS NULL
       ) AS incomplete_rows,
       round_even(100 * (incomplete_rows / row_count) * 100, 0) / 100 AS rule_result,
       CASE WHEN rule_result >= 10 THEN 'Red' WHEN rule_result >= 5 THEN 'Amber' ELSE 'Green' END
           AS result_rag
FROM postings
GROUP BY posted_date, channel

WITH delays AS (
    SELECT posted_at, epoch_us(min(loaded_at)) - epoch_us(posted_at) AS micros
    FROM postings GROUP BY posting_id, posted_at)
SELECT posted_at::DATE AS posted_date,
       count(*) AS posting_count,
       count(*) FILTER (micros > 86400000000) AS late_postings,
       floor(max(micros) / 1000000)::BIGINT AS max_delay_seconds,
       round_even(100 * (late_postings / posting_count) * 100, 0) / 100 AS rule_result,
       CASE WHEN rule_result >= 10 THEN 'Red' WHEN rule_result >= 5 THEN 'Amber' ELSE 'Green' END
           AS result_rag
FROM delays
GROUP BY posted_date

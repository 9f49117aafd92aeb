WITH calendar AS (
    SELECT channel, unnest(range(91)) AS day_number FROM (SELECT DISTINCT channel FROM postings)),
counted AS (
    SELECT calendar.channel, day_number, count(posting_id) AS row_count
    FROM calendar LEFT JOIN postings
        ON postings.channel IS NOT DISTINCT FROM calendar.channel
        AND business_date = DATE '2023-11-01' + day_number::INT
    GROUP BY ALL),
compared AS (
    SELECT *, if(day_number < 7, NULL, round_even(100 * avg(row_count) OVER (
        PARTITION BY channel ORDER BY day_number ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ), 0) / 100) AS baseline
    FROM counted)
SELECT channel, DATE '2023-11-01' + day_number::INT AS business_date, row_count, baseline,
       round_even((100 * abs(row_count - baseline)) / nullif(baseline, 0) * 100, 0) / 100
           AS rule_result,
       CASE WHEN rule_result >= 50 THEN 'Red' WHEN rule_result >= 25 THEN 'Amber'
            WHEN rule_result < 25 OR day_number < 7 THEN 'Green' END AS result_rag
FROM compared

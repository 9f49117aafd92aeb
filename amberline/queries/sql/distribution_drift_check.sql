WITH cells AS (
    SELECT business_date, unnest(['channel', 'currency', 'amount']) AS column_name,
           unnest([channel, currency,
                   (sign(amount) * length(abs(amount::DECIMAL(38, 2) * 100)::HUGEINT::TEXT))::TEXT])
               AS class
    FROM postings WHERE business_date IS NOT NULL),
counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
sides AS (
    SELECT column_name, days.business_date, class,
           sum(if(counts.business_date = days.business_date, n, 0)) AS own,
           sum(if(counts.business_date < days.business_date, n, 0)) AS earlier
    FROM (SELECT DISTINCT business_date FROM counts) AS days
    JOIN counts ON counts.business_date <= days.business_date
    GROUP BY ALL),
gaps AS (
    SELECT *, abs(own / sum(own) OVER day - earlier / nullif(sum(earlier) OVER day, 0)) AS gap
    FROM sides WINDOW day AS (PARTITION BY column_name, business_date))
SELECT column_name, business_date, sum(own)::BIGINT AS row_count,
       sum(earlier)::BIGINT AS baseline_rows, 50 * sum(gap) AS rule_result,
       CASE WHEN round(rule_result, 10) >= 10 THEN 'Red'
            WHEN round(rule_result, 10) >= 5 THEN 'Amber' ELSE 'Green' END AS result_rag
FROM gaps
GROUP BY column_name, business_date

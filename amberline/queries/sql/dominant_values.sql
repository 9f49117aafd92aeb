SELECT column_name, column_value, count(*) AS approx_rows
FROM (SELECT account_id::VARCHAR AS account_id, currency, channel, memo FROM postings)
    UNPIVOT (column_value FOR column_name IN (account_id, currency, channel, memo))
GROUP BY column_name, column_value
QUALIFY count(*) >= 0.015::DOUBLE * sum(count(*)) OVER (PARTITION BY column_name)

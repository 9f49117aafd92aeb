SELECT snapshot_date,
       sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after,
       count(*) FILTER (is_latest_snapshot_flag = 'Y') AS latest_rows
FROM (SELECT *, count(*) AS copies FROM rule_results GROUP BY ALL)
GROUP BY ALL

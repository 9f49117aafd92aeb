WITH trials AS (
    SELECT rule_id, amber, red, unnest([3, 7, 14, 30]::BIGINT[]) AS window_size
    FROM $variance_rules),
days AS (
    SELECT rule_id, numerator_result AS n, list(numerator_result) OVER (
        PARTITION BY rule_id ORDER BY snapshot_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM $daily_results),
changes AS (
    SELECT trials.*,
           round_even(list_avg(earlier[-window_size:]) * 100, 0) / 100 AS b,
           round_even((100 * abs(n - b)) / nullif(b, 0) * 100, 0) / 100 AS change
    FROM trials LEFT JOIN days ON days.rule_id = trials.rule_id AND len(earlier) >= window_size)
SELECT rule_id, window_size,
       count(change) AS tested,
       count(*) FILTER (change >= amber AND change < red) AS amber_results,
       count(*) FILTER (change >= red) AS red_results
FROM changes
GROUP BY ALL

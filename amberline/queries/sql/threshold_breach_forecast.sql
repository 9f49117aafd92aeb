WITH fitted AS (
    SELECT rule_id, count(*) AS points,
           covar_pop(rule_result, x) / var_pop(x) AS slope,
           avg(rule_result) + slope * (14 - avg(x)) AS forecast,
           arg_max(amber_threshold, x) AS amber, arg_max(red_threshold, x) AS red
    FROM (SELECT *, snapshot_date - DATE '2024-01-30' AS x FROM $daily_results)
    WHERE rule_result IS NOT NULL
    GROUP BY rule_id)
SELECT rule_id, points, slope, forecast,
       CASE WHEN forecast + 0.000001 >= red THEN 'Red'
            WHEN forecast + 0.000001 >= amber THEN 'Amber' ELSE 'Green' END AS forecast_rag
FROM fitted
WHERE points >= 5

SELECT regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1), '[0-9]+', '#', 'g')
           AS reason,
       count(*) AS failures,
       count(DISTINCT rule_id) AS rule_count,
       count(*) FILTER (is_latest_snapshot_flag = 'Y') AS latest_failures,
       min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date
FROM (SELECT DISTINCT * FROM execution_status WHERE is_successful = 'N')
GROUP BY reason

SELECT coalesce(check_name, 'Unknown') AS check_name, count(*) AS failures,
       (sum(count(*)) OVER ())::BIGINT AS total_failures
FROM (SELECT DISTINCT * FROM entry_checks)
WHERE upper(conclusion) = 'FAILURE'
GROUP BY 1
QUALIFY failures * 100 >= total_failures

SELECT response_id, entry_index, check_index, check_name,
       CASE upper(status)
           WHEN 'COMPLETED' THEN CASE upper(conclusion)
               WHEN 'SUCCESS' THEN '✓' WHEN 'FAILURE' THEN '✗' WHEN 'CANCELLED' THEN '⊘' ELSE '?' END
           WHEN 'IN_PROGRESS' THEN '▶'
           WHEN 'QUEUED' THEN '⏸'
           ELSE '?'
       END AS badge,
       upper(coalesce(nullif(conclusion, ''), status)) AS status_text,
       greatest(count(*) OVER (PARTITION BY response_id, entry_index) - 10, 0) AS more_checks
FROM $check_normalise
QUALIFY check_index < 10

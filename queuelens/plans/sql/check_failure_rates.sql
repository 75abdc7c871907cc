WITH result AS (
    SELECT DISTINCT repository, commit_sha, coalesce(check_name, 'Unknown') AS check_name, completed_at,
           upper(conclusion) AS verdict
    FROM entry_checks
    WHERE upper(status) = 'COMPLETED'
)
SELECT repository, check_name, count(*) AS results, count(*) FILTER (verdict = 'SUCCESS') AS succeeded,
       count(*) FILTER (verdict = 'FAILURE') AS failed, count(*) FILTER (verdict = 'CANCELLED') AS cancelled,
       count(*) FILTER (verdict = 'SKIPPED') AS skipped,
       count(*) FILTER (coalesce(verdict, '') NOT IN ('SUCCESS', 'FAILURE', 'CANCELLED', 'SKIPPED')) AS other_results,
       failed / nullif(succeeded + failed, 0) AS failure_rate
FROM result
GROUP BY repository, check_name

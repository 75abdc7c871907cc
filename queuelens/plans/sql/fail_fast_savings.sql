WITH first_failures AS (
    SELECT repository, commit_sha, min(completed_at) AS failed_at,
           first(coalesce(check_name, 'Unknown') ORDER BY completed_at, coalesce(check_name, 'Unknown')) AS failed_check
    FROM entry_checks
    WHERE upper(conclusion) = 'FAILURE'
    GROUP BY ALL
)
SELECT repository, count(DISTINCT commit_sha) FILTER (failed_at IS NOT NULL) AS failed_commits,
       sum(micros) / 6e7 AS total_minutes,
       sum(if(
           completed_at > failed_at AND check_name != failed_check,
           least(micros, epoch_us(completed_at) - epoch_us(failed_at)), 0
       )) / 6e7 AS avoidable_minutes,
       avoidable_minutes / total_minutes AS avoidable_share
FROM $runs LEFT JOIN first_failures USING (repository, commit_sha)
GROUP BY repository

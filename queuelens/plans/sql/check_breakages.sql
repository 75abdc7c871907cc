WITH verdicts AS (
    SELECT repository, branch, coalesce(check_name, 'Unknown') AS name, commit_sha, completed_at,
           upper(conclusion) = 'FAILURE' AS failed
    FROM entry_checks
    WHERE completed_at IS NOT NULL AND upper(conclusion) IN ('SUCCESS', 'FAILURE')
    QUALIFY row_number() OVER (
        PARTITION BY repository, branch, name, commit_sha ORDER BY completed_at DESC, failed DESC
    ) = 1
), runs AS (
    SELECT *, row_number() OVER in_order AS place, count(*) FILTER (NOT failed) OVER in_order AS run,
           lead(completed_at) OVER in_order AS next_at
    FROM verdicts
    WINDOW in_order AS (PARTITION BY repository, branch, name ORDER BY completed_at, commit_sha)
)
SELECT repository, branch, name AS check_name, first(commit_sha ORDER BY place) AS first_commit_sha,
       min(completed_at) AS broken_at, count(*) AS failed_commits, last(next_at ORDER BY place) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(broken_at)) / 1e6 / 60 AS recovery_minutes
FROM runs
WHERE failed
GROUP BY repository, branch, name, run
HAVING count(*) >= 2

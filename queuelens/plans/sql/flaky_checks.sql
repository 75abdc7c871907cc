WITH seen AS (
    SELECT DISTINCT repository, commit_sha, coalesce(check_name, 'Unknown') AS check_name,
           upper(conclusion) AS verdict, started_at, completed_at
    FROM entry_checks
), flakes AS (
    SELECT repository, check_name, count(DISTINCT commit_sha) AS flaky_commits
    FROM seen AS bad JOIN seen AS good USING (repository, commit_sha, check_name)
    WHERE bad.verdict = 'FAILURE' AND good.verdict = 'SUCCESS' AND good.started_at >= bad.completed_at
    GROUP BY ALL
)
SELECT repository, check_name, count(DISTINCT commit_sha) AS commits,
       count(DISTINCT commit_sha) FILTER (verdict = 'FAILURE') AS failed_commits, flaky_commits,
       flaky_commits / commits AS flake_rate
FROM seen JOIN flakes USING (repository, check_name)
GROUP BY repository, check_name, flaky_commits

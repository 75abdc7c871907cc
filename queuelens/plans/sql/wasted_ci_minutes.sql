WITH replaced AS (
    SELECT DISTINCT repository, commit_sha, true AS is_replaced
    FROM $stay_entries
    WHERE commit_sha IS NOT NULL
    QUALIFY commit_sha != arg_max(commit_sha, sighting) OVER (PARTITION BY repository, branch, pr_number, enqueued_at)
)
SELECT repository, count(DISTINCT commit_sha) AS commits,
       count(DISTINCT commit_sha) FILTER (is_replaced) AS replaced_commits, sum(micros) / 1e6 / 60 AS total_minutes,
       coalesce(sum(micros) FILTER (is_replaced), 0) / 1e6 / 60 AS wasted_minutes
FROM $runs LEFT JOIN replaced USING (repository, commit_sha)
GROUP BY ALL

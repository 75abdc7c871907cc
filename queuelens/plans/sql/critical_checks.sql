WITH settled AS (
    SELECT repository, commit_sha
    FROM entry_checks
    GROUP BY repository, commit_sha, snapshot_id
    HAVING count(*) FILTER (upper(status) IN ('QUEUED', 'IN_PROGRESS', 'WAITING', 'PENDING')) = 0
), critical AS (
    SELECT *, epoch_us(completed_at) - epoch_us(coalesce(lead(completed_at) OVER last_first, started_at)) AS margin
    FROM $runs SEMI JOIN settled USING (repository, commit_sha)
    WINDOW last_first AS (PARTITION BY repository, commit_sha ORDER BY completed_at DESC, check_name, started_at)
    QUALIFY row_number() OVER last_first = 1
)
SELECT repository, check_name, count(*) AS critical_commits,
       count(*) / sum(count(*)) OVER (PARTITION BY repository) AS commit_share, sum(margin) / 1e6 AS margin_seconds
FROM critical
GROUP BY repository, check_name

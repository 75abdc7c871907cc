WITH newest AS (
    SELECT response_id, repository, size FROM $fetches
    WHERE branch = 'main'
    QUALIFY row_number() OVER (PARTITION BY repository ORDER BY polled_at DESC, response_id DESC) = 1
), waiting AS (
    SELECT *, node.headCommit IS NOT NULL AS has_commit,
           (epoch_us(polled_at) - epoch_us($instant(node.enqueuedAt))) / 1e6 AS waited
    FROM $listed_entries
), shown AS (
    SELECT response_id, entry_index,
           coalesce(node.pullRequest.number::VARCHAR, 'N/A') AS pr_number,
           coalesce(node.pullRequest.title, 'N/A') AS pr_title,
           coalesce(node.pullRequest.author.login, 'N/A') AS author,
           coalesce(node.pullRequest.url, 'N/A') AS pr_url,
           coalesce(node.position::VARCHAR, 'N/A') AS queue_position,
           coalesce(node.state, 'N/A') AS state,
           $wait_label(waited) AS time_in_queue,
           nullif(node.estimatedTimeToMerge, 0) AS estimate_seconds,
           floor(estimate_seconds / 60)::BIGINT AS estimate_minutes,
           if(has_commit, coalesce(left(node.headCommit.oid, 7), 'N/A'), NULL) AS short_sha,
           if(has_commit, coalesce(node.headCommit.statusCheckRollup.state, 'UNKNOWN'), NULL) AS overall_state,
           ci_started_at,
           if(has_commit, total_checks, NULL) AS total_checks,
           if(has_commit, running, NULL) AS running,
           if(has_commit, completed, NULL) AS completed,
           if(has_commit, queued, NULL) AS queued
    FROM waiting
)
SELECT repository, coalesce(entry_index + 1, 0) AS ordinal, size AS total_prs,
       shown.* EXCLUDE (response_id, entry_index)
FROM newest LEFT JOIN shown USING (response_id)

WITH summaries AS (
    SELECT snapshot_id, entry_index, strftime(min(started_at), '%Y-%m-%dT%H:%M:%SZ') AS ci_started_at,
           count(*) AS total,
           count(*) FILTER (upper(status) = 'IN_PROGRESS') AS running,
           count(*) FILTER (upper(status) = 'COMPLETED') AS completed,
           count(*) FILTER (upper(status) = 'QUEUED') AS queued,
           list(coalesce(check_name, 'Unknown') ORDER BY check_index) AS names
    FROM (SELECT DISTINCT * FROM entry_checks)
    GROUP BY ALL
), lists AS (
    SELECT snapshot_id, list({
        'pr_number': pr_number, 'state': state, 'commit_sha': commit_sha, 'ci_started_at': ci_started_at,
        'total_checks': coalesce(total, 0), 'running': coalesce(running, 0), 'completed': coalesce(completed, 0),
        'queued': coalesce(queued, 0), 'check_names': coalesce(names, [])
    } ORDER BY entry_index) AS listed
    FROM (SELECT DISTINCT * FROM queue_entries) LEFT JOIN summaries USING (snapshot_id, entry_index)
    GROUP BY ALL
)
SELECT snapshot_id, repository, branch, taken_at, coalesce(len(listed), 0) AS total_prs, coalesce(listed, []) AS entries
FROM (SELECT DISTINCT * FROM queue_snapshots) LEFT JOIN lists USING (snapshot_id)

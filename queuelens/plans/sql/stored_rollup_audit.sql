WITH entries AS (
    SELECT file_path, (generate_subscripts(doc.entries, 1) - 1)::INT AS entry_index, unnest(doc.entries).ci_status AS ci
    FROM $judged_files
    WHERE reason IS NULL
), recomputed AS (
    SELECT *, coalesce(ci.checks, []) AS checks, len(checks) AS total_checks,
           len(list_filter(checks, lambda c: upper(c.status) = 'IN_PROGRESS')) AS running,
           len(list_filter(checks, lambda c: upper(c.status) = 'COMPLETED')) AS completed,
           len(list_filter(checks, lambda c: upper(c.status) = 'QUEUED')) AS queued,
           list_min(list_transform(checks, lambda c: $instant(c.started_at))) AS ci_started_at
    FROM entries
    WHERE ci IS NOT NULL
)
SELECT * EXCLUDE (ci, checks), concat_ws(',',
           if(total_checks IS DISTINCT FROM ci.total_checks, 'total_checks', NULL),
           if(running IS DISTINCT FROM ci.running, 'running', NULL),
           if(completed IS DISTINCT FROM ci.completed, 'completed', NULL),
           if(queued IS DISTINCT FROM ci.queued, 'queued', NULL),
           if(ci_started_at IS DISTINCT FROM $instant(ci.ci_started_at), 'ci_started_at', NULL)
       ) AS differing
FROM recomputed
WHERE differing != ''

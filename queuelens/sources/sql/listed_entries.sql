-- The raw entries of good fetches, with their checks and CI summary.
SELECT *,
       coalesce(node.headCommit.statusCheckRollup.contexts.nodes, []) AS checks,
       list_min(list_transform(checks, lambda c: $instant(c.startedAt))) AS ci_started_at,
       len(checks) AS total_checks,
       len(list_filter(checks, lambda c: upper(c.status) = 'IN_PROGRESS')) AS running,
       len(list_filter(checks, lambda c: upper(c.status) = 'COMPLETED')) AS completed,
       len(list_filter(checks, lambda c: upper(c.status) = 'QUEUED')) AS queued
FROM (
    SELECT response_id, repository, branch, polled_at, unnest(nodes) AS node,
           (generate_subscripts(nodes, 1) - 1)::INT AS entry_index
    FROM $fetches
    WHERE good
)

SELECT response_id, entry_index, node.headCommit.oid AS commit_sha,
       node.headCommit.statusCheckRollup.state AS overall_state, ci_started_at, total_checks, running, completed, queued
FROM $listed_entries
WHERE node.headCommit IS NOT NULL

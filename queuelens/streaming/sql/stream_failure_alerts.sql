SELECT DISTINCT e.repository, e.branch, pr_number, coalesce(author, 'N/A') AS author, c.commit_sha,
       coalesce(check_name, 'Unknown') AS check_name
FROM entry_checks AS c JOIN queue_entries AS e USING (snapshot_id, entry_index)
WHERE upper(status) = 'COMPLETED' AND upper(conclusion) = 'FAILURE' AND pr_number IS NOT NULL

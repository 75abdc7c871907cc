-- Each check name with each commit on which it fails.
SELECT DISTINCT repository, commit_sha, coalesce(check_name, 'Unknown') AS check_name
FROM entry_checks
WHERE upper(conclusion) = 'FAILURE'

-- Each execution of a check that took some time, once.
SELECT DISTINCT repository, commit_sha, coalesce(check_name, 'Unknown') AS check_name, started_at, completed_at,
       epoch_us(completed_at) - epoch_us(started_at) AS micros
FROM entry_checks
WHERE completed_at > started_at

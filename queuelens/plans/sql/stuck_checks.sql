SELECT repository, commit_sha, coalesce(check_name, 'Unknown') AS check_name, upper(status) AS status, started_at,
       count(*) AS sightings, min(taken_at) AS first_flagged_at,
       max(epoch_us(taken_at) - epoch_us(started_at)) / 1e6 / 60 AS stuck_minutes
FROM (SELECT DISTINCT * FROM entry_checks)
WHERE upper(status) IN ('QUEUED', 'WAITING', 'IN_PROGRESS') AND taken_at >= started_at + INTERVAL 120 MINUTE
GROUP BY ALL

SELECT repository, commit_sha, name AS check_name, link AS details_url, upper(status) AS status,
       upper(conclusion) AS conclusion, started_at, completed_at, min(taken_at) OVER run AS first_seen,
       taken_at AS last_seen, count(*) OVER run AS sightings
FROM (SELECT DISTINCT *, coalesce(check_name, 'Unknown') AS name, coalesce(details_url, '') AS link FROM entry_checks)
WINDOW run AS (PARTITION BY repository, commit_sha, name, link)
QUALIFY row_number() OVER (run ORDER BY taken_at DESC, snapshot_id DESC, entry_index DESC, check_index DESC) = 1

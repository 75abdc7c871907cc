WITH polls AS (
    SELECT DISTINCT snapshot_id, repository, branch, taken_at, total_prs FROM queue_snapshots
), own AS (
    SELECT *, 'snapshot' AS kind FROM polls
    UNION ALL BY NAME
    SELECT DISTINCT snapshot_id, entry_index, repository, branch, taken_at, 'entry' AS kind FROM queue_entries
    UNION ALL BY NAME
    SELECT DISTINCT snapshot_id, entry_index, check_index, repository, branch, taken_at, 'check' AS kind
    FROM entry_checks
), filed AS (
    SELECT coalesce(polls.repository, own.repository) AS repository, coalesce(polls.branch, own.branch) AS branch,
           coalesce(polls.taken_at, own.taken_at)::DATE AS taken_date, kind, own.total_prs
    FROM own LEFT JOIN polls USING (snapshot_id)
), judged AS (
    SELECT *, coalesce(taken_date <= (SELECT max(taken_at)::DATE - 7 FROM polls), false) AS expired FROM filed
)
SELECT repository, branch, taken_date, expired, count(*) FILTER (kind = 'snapshot') AS snapshots,
       count(*) FILTER (kind = 'entry') AS entries, count(*) FILTER (kind = 'check') AS checks,
       avg(total_prs) AS avg_prs, max(total_prs) AS max_prs, if(expired, 0, count(*)) AS rows_left
FROM judged
GROUP BY repository, branch, taken_date, expired

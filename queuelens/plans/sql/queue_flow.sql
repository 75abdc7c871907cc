WITH polls AS (
    SELECT poll.snapshot_id, poll.repository, poll.branch, poll.taken_at, list_distinct(list(pr_number)) AS numbers
    FROM queue_snapshots AS poll LEFT JOIN queue_entries USING (snapshot_id)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(snapshot_id) OVER queue AS previous_id, lag(numbers) OVER queue AS earlier,
           len(list_intersect(numbers, earlier)) AS prs_stayed
    FROM polls
    WINDOW queue AS (PARTITION BY repository, branch ORDER BY taken_at, snapshot_id)
)
SELECT snapshot_id, repository, branch, taken_at, previous_id, len(numbers) - prs_stayed AS prs_joined,
       len(earlier) - prs_stayed AS prs_left, prs_stayed
FROM steps
WHERE previous_id IS NOT NULL

WITH marked AS (
    SELECT *, lag(total_prs) OVER queue >= 5 AND taken_at < lag(taken_at) OVER queue + INTERVAL 60 MINUTE AS goes_on
    FROM $sized_polls
    WINDOW queue AS (PARTITION BY repository, branch ORDER BY taken_at, snapshot_id)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE)
                  OVER (PARTITION BY repository, branch ORDER BY taken_at, snapshot_id) AS episode
    FROM marked
    WHERE total_prs >= 5
)
SELECT first(snapshot_id ORDER BY taken_at, snapshot_id) AS first_snapshot_id, repository, branch,
       min(taken_at) AS started_at, max(taken_at) AS ended_at, count(*) AS polls, max(total_prs) AS peak_prs,
       avg(total_prs) AS avg_prs
FROM numbered
GROUP BY repository, branch, episode

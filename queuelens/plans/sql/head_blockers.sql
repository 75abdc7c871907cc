WITH fronts AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_id) - 1 AS behind
    FROM (SELECT DISTINCT * FROM queue_entries)
    QUALIFY entry_index = min(entry_index) OVER (PARTITION BY snapshot_id)
)
SELECT repository, branch,
       (row_number() OVER (PARTITION BY repository, branch ORDER BY sum(behind) DESC, pr_number))::INT AS blocker_rank,
       pr_number, count(*) AS polls_at_front, sum(behind)::BIGINT AS entries_behind, max(behind) AS max_behind
FROM fronts
WHERE pr_number IS NOT NULL AND behind > 0
GROUP BY repository, branch, pr_number
QUALIFY blocker_rank <= 5

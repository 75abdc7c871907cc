WITH marked AS (
    SELECT *, taken_at > lag(taken_at) OVER (PARTITION BY repository, branch, pr_number ORDER BY taken_at)
                  + INTERVAL 75 MINUTE AS after_gap
    FROM (SELECT DISTINCT * FROM queue_entries)
    WHERE pr_number IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY repository, branch, pr_number ORDER BY taken_at) AS number
    FROM marked
)
SELECT repository, branch, pr_number, min(taken_at) AS first_seen, max(taken_at) AS last_seen, count(*) AS sightings,
       min(entry_index) AS best_index
FROM numbered
GROUP BY repository, branch, pr_number, number

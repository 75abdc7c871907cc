WITH latest AS (
    SELECT repository, branch, polled_at AS last_polled_at, good AS last_fetch_good
    FROM $fetches
    QUALIFY row_number() OVER (PARTITION BY repository, branch ORDER BY polled_at DESC, response_id DESC) = 1
), known AS (
    SELECT repository, branch, response_id, polled_at AS as_of, size AS total_prs,
           nodes[1].pullRequest.number AS front_pr_number,
           nodes[-1].estimatedTimeToMerge / 60 AS estimated_clear_time_minutes
    FROM $fetches
    WHERE good
    QUALIFY row_number() OVER (PARTITION BY repository, branch ORDER BY polled_at DESC, response_id DESC) = 1
)
SELECT * FROM latest LEFT JOIN known USING (repository, branch)

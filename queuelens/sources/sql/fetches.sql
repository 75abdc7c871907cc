-- Each API response once, with its entry list and whether the fetch was good.
SELECT *, CASE WHEN good THEN len(nodes) ELSE 0 END AS size
FROM (
    SELECT response_id, repo_owner || '/' || repo_name AS repository, branch, polled_at, http_status, body,
           body.data.repository.mergeQueue.entries.nodes AS nodes,
           coalesce(http_status < 400 AND body.errors IS NULL AND nodes IS NOT NULL, false) AS good
    FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY response_id) = 1
)

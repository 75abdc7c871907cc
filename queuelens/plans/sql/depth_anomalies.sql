WITH polls AS (
    SELECT snapshot_id, repository, branch, hour(pst)::INT AS hour_pst, total_prs FROM $sized_polls
), medians AS (
    SELECT repository, branch, hour_pst, list(total_prs ORDER BY total_prs)[count(*) // 2 + 1] AS median_prs
    FROM polls
    GROUP BY ALL
), spreads AS (
    SELECT repository, branch, hour_pst, median_prs,
           list_sort(list(abs(total_prs - median_prs)))[count(*) // 2 + 1] AS spread
    FROM polls JOIN medians USING (repository, branch, hour_pst)
    GROUP BY ALL
)
SELECT *, (total_prs - median_prs) / greatest(spread, 1) AS score, score > 3 AS is_anomaly
FROM polls JOIN spreads USING (repository, branch, hour_pst)

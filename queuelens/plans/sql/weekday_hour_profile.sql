WITH cells AS (
    SELECT repository, branch, isodow(pst)::INT AS weekday_pst, hour(pst)::INT AS hour_pst, count(*) AS n,
           avg(total_prs) AS avg_prs, list(total_prs ORDER BY total_prs) AS sizes,
           avg((total_prs > 0)::INT) AS busy_share
    FROM $sized_polls
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(24))::INT AS hour_pst
    FROM (SELECT *, unnest(range(1, 8))::INT AS weekday_pst FROM (SELECT DISTINCT repository, branch FROM cells))
)
SELECT grid.*, coalesce(n, 0) AS polls, avg_prs, sizes[n // 2 + 1] AS median_prs, sizes[9 * n // 10 + 1] AS p90_prs,
       busy_share
FROM grid LEFT JOIN cells USING (repository, branch, weekday_pst, hour_pst)

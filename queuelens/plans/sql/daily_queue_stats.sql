WITH days AS (
    SELECT repository, branch, pst::DATE AS date_pst, count(*) AS polls, count(*) FILTER (total_prs = 0) AS empty_polls,
           avg(total_prs) AS avg_prs, max(total_prs) AS max_prs,
           first(taken_at ORDER BY total_prs DESC, taken_at) AS peak_at
    FROM $sized_polls
    GROUP BY ALL
)
SELECT today.*, today.avg_prs - earlier.avg_prs AS avg_change
FROM days AS today LEFT JOIN days AS earlier
    ON (today.repository, today.branch, today.date_pst - 1) = (earlier.repository, earlier.branch, earlier.date_pst)

SELECT repository, branch, window_start, window_start + INTERVAL 2 HOUR AS window_end, count(*) AS polls,
       avg(total_prs) AS avg_prs, max(total_prs) AS max_prs
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, taken_at) - to_minutes(unnest([0, 30, 60, 90])) AS window_start
    FROM $sized_polls
)
GROUP BY ALL

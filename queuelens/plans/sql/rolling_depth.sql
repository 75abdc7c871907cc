SELECT snapshot_id, repository, branch, taken_at, total_prs, count(*) OVER last_day AS polls_24h,
       avg(total_prs) OVER last_day AS avg_prs_24h, max(total_prs) OVER last_day AS max_prs_24h
FROM $sized_polls
WINDOW last_day AS (
    PARTITION BY repository, branch ORDER BY epoch_us(taken_at) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)

SELECT repository, branch, lag(taken_at) OVER (PARTITION BY repository, branch ORDER BY taken_at) AS gap_start,
       taken_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       floor(gap_seconds / 1800)::BIGINT - 1 AS missed_polls
FROM (SELECT DISTINCT repository, branch, taken_at FROM queue_snapshots)
QUALIFY gap_seconds >= 3600

WITH offered AS (
    SELECT *,
           unnest(generate_series(date_trunc('hour', taken_at), taken_at + INTERVAL 2 HOUR, INTERVAL 30 MINUTE)) AS tick
    FROM $sized_polls
), sizes AS (
    SELECT repository, branch, tick, last(total_prs ORDER BY taken_at, snapshot_id) AS size
    FROM offered
    WHERE taken_at <= tick AND tick < taken_at + INTERVAL 60 MINUTE
    GROUP BY ALL
)
SELECT tick, count(*) AS queues, count(*) FILTER (size > 0) AS busy_queues, sum(size)::BIGINT AS total_prs,
       max(size) AS max_prs
FROM sizes
GROUP BY ALL

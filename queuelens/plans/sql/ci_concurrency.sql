WITH spread AS (
    SELECT *, unnest(range(date_trunc('hour', started_at), completed_at, INTERVAL 1 HOUR)) AS hour_start FROM $runs
), pieces AS (
    SELECT repository, hour_start, greatest(started_at, hour_start) AS since,
           least(completed_at, hour_start + INTERVAL 1 HOUR) AS until
    FROM spread
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY repository, hour_start ORDER BY moment) AS running
    FROM (SELECT *, unnest([since, until]) AS moment, unnest([1, -1]) AS step FROM pieces)
)
SELECT repository, hour_start, count(*) AS runs, sum(epoch_us(until) - epoch_us(since)) / 1e6 AS busy_seconds,
       max(running)::BIGINT AS peak_running
FROM levels
WHERE step = 1
GROUP BY ALL

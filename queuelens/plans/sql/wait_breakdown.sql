WITH spans AS (
    SELECT repository, branch, pr_number, enqueued_at, epoch_us(enqueued_at) AS since, epoch_us(max(taken_at)) AS till,
           list(DISTINCT commit_sha) AS shas, row(repository, branch, pr_number, enqueued_at) AS stay
    FROM $stay_entries
    GROUP BY repository, branch, pr_number, enqueued_at
    HAVING till > since
), runs AS (
    SELECT DISTINCT repository, commit_sha, epoch_us(started_at) AS began,
           epoch_us(CASE upper(status) WHEN 'COMPLETED' THEN completed_at WHEN 'IN_PROGRESS' THEN taken_at END) AS ended
    FROM entry_checks
), steps AS (
    SELECT stay, unnest([greatest(began, since), least(ended, till)]) AS instant, unnest([1, -1]) AS step
    FROM spans JOIN runs USING (repository)
    WHERE list_contains(shas, commit_sha) AND began < ended AND began < till AND since < ended
), levels AS (
    SELECT *, sum(step) OVER in_order AS running, lead(instant) OVER in_order - instant AS micros
    FROM steps
    WINDOW in_order AS (PARTITION BY stay ORDER BY instant)
), ci AS (
    SELECT stay, min(instant) AS began, max(instant) AS ended, sum(micros) FILTER (running > 0) AS busy,
           sum(micros) FILTER (running = 0) AS idle
    FROM levels
    GROUP BY stay
)
SELECT repository, branch, pr_number, enqueued_at, (till - since) / 1e6 AS waited_seconds,
       (coalesce(began, till) - since) / 1e6 AS before_seconds, coalesce(busy, 0) / 1e6 AS ci_seconds,
       coalesce(idle, 0) / 1e6 AS between_seconds, coalesce(till - ended, 0) / 1e6 AS after_seconds
FROM spans LEFT JOIN ci USING (stay)

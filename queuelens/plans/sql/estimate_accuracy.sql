WITH errors AS (
    SELECT repository, branch, entry_index,
           estimated_time_to_merge_seconds - (epoch_us(last_seen) - epoch_us(taken_at)) / 1e6 AS error
    FROM $stay_entries
    JOIN $stays USING (repository, branch, pr_number, enqueued_at)
    JOIN (SELECT repository, branch, max(taken_at) AS last_poll FROM queue_snapshots GROUP BY ALL)
        USING (repository, branch)
    WHERE estimated_time_to_merge_seconds > 0 AND last_poll > last_seen
)
SELECT repository, branch, entry_index, count(*) AS estimates, avg(error) AS mean_error_seconds,
       avg(abs(error)) AS mean_abs_error_seconds, avg((abs(error) <= 1800)::INT) AS within_poll_share
FROM errors
GROUP BY ALL

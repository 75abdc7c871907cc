SELECT repository, branch, pr_number, enqueued_at, (row_number() OVER tries)::INT AS attempt,
       lag(enqueued_at) OVER tries AS previous_enqueued_at, lag(failed) OVER tries AS previous_failed,
       (epoch_us(enqueued_at) - epoch_us(lag(last_seen) OVER tries)) / 1e6 / 60 AS away_minutes
FROM $stays
WINDOW tries AS (PARTITION BY repository, branch, pr_number ORDER BY enqueued_at)
QUALIFY attempt >= 2

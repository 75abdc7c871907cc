SELECT coalesce(author, 'N/A') AS author, count(*) AS stays, count(DISTINCT repository) AS repositories,
       count(DISTINCT (repository, pr_number)) AS pull_requests, count(*) FILTER (failed) AS failed_stays,
       sum(micros) / 1e6 / 60 AS total_wait_minutes, max(micros) / 1e6 / 60 AS max_wait_minutes
FROM (SELECT *, greatest(epoch_us(last_seen) - epoch_us(enqueued_at), 0) AS micros FROM $stays)
GROUP BY 1

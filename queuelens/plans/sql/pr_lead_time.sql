SELECT repository, pr_number, min(created) AS created_at, min(enqueued) AS first_enqueued_at,
       max(polled_at) AS last_seen, count(DISTINCT enqueued) AS attempts,
       (epoch_us(first_enqueued_at) - epoch_us(created_at)) / 1e6 / 3600 AS review_hours,
       (epoch_us(last_seen) - epoch_us(first_enqueued_at)) / 1e6 / 3600 AS queue_hours
FROM (
    SELECT repository, polled_at, node.pullRequest.number AS pr_number,
           $instant(node.pullRequest.createdAt) AS created, $instant(node.enqueuedAt) AS enqueued
    FROM $listed_entries
)
WHERE pr_number IS NOT NULL
GROUP BY repository, pr_number

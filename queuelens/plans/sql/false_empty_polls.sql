SELECT snapshot_id, repository, branch, taken_at, count(*) AS open_stays, min(enqueued_at) AS oldest_enqueued_at
FROM $sized_polls JOIN $stays USING (repository, branch)
WHERE total_prs = 0 AND first_seen < taken_at AND taken_at < last_seen
GROUP BY ALL

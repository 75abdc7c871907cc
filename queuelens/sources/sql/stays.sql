-- One row per stay.
SELECT repository, branch, pr_number, enqueued_at, min(taken_at) AS first_seen, max(taken_at) AS last_seen,
       count(*) FILTER (upper(overall_state) = 'FAILURE') > 0 AS failed, last(author ORDER BY sighting) AS author
FROM $stay_entries
GROUP BY ALL

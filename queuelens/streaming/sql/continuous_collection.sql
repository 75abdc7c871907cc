SELECT response_id, repository, branch, polled_at AS taken_at,
       strftime(polled_at, 'merge_queue_%Y%m%d_%H%M%S.json') AS file_name, good AS fetched, size AS total_prs,
       coalesce(checks, 0)::BIGINT AS total_checks
FROM $fetches
LEFT JOIN (SELECT response_id, sum(total_checks) AS checks FROM $listed_entries GROUP BY ALL) USING (response_id)

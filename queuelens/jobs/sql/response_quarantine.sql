SELECT response_id, repository, branch, polled_at, http_status,
       CASE
           WHEN http_status IS NULL THEN 'no_answer'
           WHEN http_status >= 400 THEN 'http_error'
           WHEN body IS NULL THEN 'no_body'
           WHEN body.errors IS NOT NULL THEN 'api_errors'
           ELSE 'no_queue'
       END AS reason,
       body.errors[1].type AS error_type, body.errors[1].message AS error_message,
       coalesce(len(nodes), 0) AS dropped_entries
FROM $fetches
WHERE NOT good

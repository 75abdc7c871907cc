WITH files AS (
    SELECT *, coalesce(doc.entries, []) AS entries,
           flatten(list_transform(entries, lambda e: coalesce(e.ci_status.checks, []))) AS checks
    FROM $judged_files
    WHERE reason IS NULL
)
SELECT file_path, doc.repository AS repository, doc.branch AS branch, taken_at, taken_at::DATE AS taken_date,
       coalesce(doc.total_prs, len(entries)) AS total_prs, len(entries) AS entry_rows, len(checks) AS check_rows,
       list_min(list_transform(entries, lambda e: $instant(e.enqueued_at))) AS first_enqueued_at,
       list_max(list_transform(checks, lambda c: $instant(c.completed_at))) AS last_completed_at
FROM files

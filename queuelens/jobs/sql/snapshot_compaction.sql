SELECT file_path, doc.repository AS repository, doc.branch AS branch, taken_at, taken_at::DATE AS taken_date,
       count(*) OVER poll AS copies, coalesce(len(doc.entries), 0) AS num_entries
FROM $judged_files
WHERE reason IS NULL
WINDOW poll AS (PARTITION BY doc.repository, doc.branch, taken_at)
QUALIFY row_number() OVER (poll ORDER BY modified_at DESC, file_path) = 1

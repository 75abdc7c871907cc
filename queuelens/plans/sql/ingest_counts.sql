SELECT regexp_replace(listed.file_path, '/?[^/]*$', '') AS folder, count(*) AS files_listed,
       count(judged.file_path) AS files_found, files_found - count(reason) AS rows_written,
       count(reason) AS files_skipped,
       CASE WHEN files_found = 0 THEN 'no_files' WHEN rows_written = 0 THEN 'no_valid_data' ELSE 'written' END
           AS outcome
FROM snapshot_files AS listed LEFT JOIN $judged_files AS judged ON listed.file_path = judged.file_path
GROUP BY 1

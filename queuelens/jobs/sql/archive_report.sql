SELECT file_path, repository, branch, report.* EXCLUDE (file_path)
FROM $snapshot_compaction AS kept JOIN $queue_report AS report USING (file_path)

SELECT file_path, strftime(taken_at - INTERVAL 8 HOUR, '%Y-%m-%d') AS date_pst,
       strftime(taken_at - INTERVAL 8 HOUR, '%H:%M:%S') AS time_pst,
       coalesce(doc.total_prs, len(doc.entries), 0) AS num_prs,
       doc.entries[-1].estimated_time_to_merge_seconds / 60 AS estimated_clear_time_minutes,
       if(ci_start <= taken_at, (epoch_us(taken_at) - epoch_us(ci_start)) / 1e6 / 60, NULL)
           AS top_job_ci_runtime_minutes
FROM $judged_files
WHERE reason IS NULL

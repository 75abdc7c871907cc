SELECT report_path, line_no,
       CASE
           WHEN datetime_pst IS NOT NULL THEN 'data'
           WHEN regexp_full_match(line_text, '\r?') THEN 'blank'
           WHEN regexp_full_match(
               line_text, 'date_pst,time_pst,num_prs,estimated_clear_time_minutes,top_job_ci_runtime_minutes\r?'
           ) THEN 'header'
           ELSE 'bad'
       END AS kind,
       datetime_pst, num_prs, estimated_clear_time_minutes, top_job_ci_runtime_minutes
FROM report_lines LEFT JOIN $report_data USING (report_path, line_no)

SELECT * FROM $time_series(top_job_ci_runtime_minutes)

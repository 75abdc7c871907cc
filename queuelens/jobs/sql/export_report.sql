SELECT fetches.repository, fetches.branch, strftime(fetches.polled_at - INTERVAL 8 HOUR, '%Y-%m-%d') AS date_pst,
       strftime(fetches.polled_at - INTERVAL 8 HOUR, '%H:%M:%S') AS time_pst, size AS num_prs,
       if(good, nodes[-1].estimatedTimeToMerge / 60, NULL) AS estimated_clear_time_minutes,
       if(ci_started_at <= front.polled_at, (epoch_us(front.polled_at) - epoch_us(ci_started_at)) / 1e6 / 60, NULL)
           AS top_job_ci_runtime_minutes
FROM $fetches AS fetches
LEFT JOIN (SELECT * FROM $listed_entries WHERE entry_index = 0) AS front USING (response_id)

SELECT if(grouping(place) = 1, 'all', 'folder') AS scope, coalesce(place, '') AS folder, count(*) AS snapshots,
       avg(num_prs) AS avg_prs,
       coalesce(sum(round(estimated_clear_time_minutes * 60)::BIGINT) / (count(estimated_clear_time_minutes) * 60), 0)
           AS avg_clear_minutes,
       coalesce(sum(round(top_job_ci_runtime_minutes * 6e7)::BIGINT) / 1e6
           / (count(top_job_ci_runtime_minutes) * 60), 0) AS avg_runtime_minutes,
       printf('%.1f', avg_prs) AS avg_prs_text, printf('%.1f', avg_clear_minutes) AS avg_clear_text,
       printf('%.1f', avg_runtime_minutes) AS avg_runtime_text
FROM (SELECT *, regexp_replace(file_path, '/?[^/]*$', '') AS place FROM $queue_report)
GROUP BY ROLLUP (place)
HAVING count(*) > 0

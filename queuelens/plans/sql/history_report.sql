WITH lists AS (
    SELECT snapshot_id, count(*) AS listed, min(entry_index) AS front,
           last(estimated_time_to_merge_seconds ORDER BY entry_index) AS estimate
    FROM (SELECT DISTINCT * FROM queue_entries)
    GROUP BY ALL
), starts AS (
    SELECT snapshot_id, min(started_at) AS ci_start
    FROM entry_checks JOIN lists USING (snapshot_id)
    WHERE entry_index = front
    GROUP BY ALL
)
SELECT DISTINCT snapshot_id, repository, branch, strftime(taken_at - INTERVAL 8 HOUR, '%Y-%m-%d') AS date_pst,
       strftime(taken_at - INTERVAL 8 HOUR, '%H:%M:%S') AS time_pst, coalesce(total_prs, listed, 0) AS num_prs,
       estimate / 60 AS estimated_clear_time_minutes,
       if(ci_start <= taken_at, (epoch_us(taken_at) - epoch_us(ci_start)) / 1e6 / 60, NULL)
           AS top_job_ci_runtime_minutes
FROM queue_snapshots LEFT JOIN lists USING (snapshot_id) LEFT JOIN starts USING (snapshot_id)

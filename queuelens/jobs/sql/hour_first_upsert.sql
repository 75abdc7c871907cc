SELECT repository, branch, (taken_at - INTERVAL 8 HOUR)::DATE AS date_pst,
       hour(taken_at - INTERVAL 8 HOUR)::INT AS hour_pst,
       snapshot_id, file_name, total_prs AS num_prs, count(*) OVER cell AS polls
FROM (SELECT DISTINCT * FROM queue_snapshots)
WINDOW cell AS (PARTITION BY repository, branch, date_pst, hour_pst)
QUALIFY row_number() OVER (cell ORDER BY file_name, snapshot_id) = 1

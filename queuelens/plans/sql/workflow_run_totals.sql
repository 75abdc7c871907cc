WITH jobs AS (
    SELECT *, string_split(details_url, '/')[-3] AS run_id, string_split(details_url, '/')[-1] AS job_id
    FROM entry_checks
    WHERE regexp_matches(details_url, '/runs/[0-9]+/job/[0-9]+$')
    QUALIFY row_number() OVER (
        PARTITION BY repository, run_id, job_id
        ORDER BY taken_at DESC, snapshot_id DESC, entry_index DESC, check_index DESC
    ) = 1
)
SELECT repository, run_id, count(*) AS jobs, count(*) FILTER (upper(status) = 'COMPLETED') AS completed_jobs,
       count(*) FILTER (upper(conclusion) = 'FAILURE') AS failed_jobs, min(started_at) AS first_started_at,
       max(completed_at) AS last_completed_at,
       sum(if(completed_at > started_at, epoch_us(completed_at) - epoch_us(started_at), 0)) / 1e6 AS job_seconds
FROM jobs
GROUP BY ALL

WITH job AS (
    SELECT repository, coalesce(check_name, 'Unknown') AS check_name, string_split(details_url, '/')[-3:] AS id,
           min(epoch_us(started_at)) FILTER (upper(status) IN ('IN_PROGRESS', 'COMPLETED'))
               - min(epoch_us(started_at)) FILTER (upper(status) IN ('QUEUED', 'WAITING')) AS micros
    FROM entry_checks
    WHERE regexp_matches(details_url, '/runs/[0-9]+/job/[0-9]+$')
    GROUP BY ALL
)
SELECT repository, check_name, count(*) AS jobs, count(*) FILTER (micros >= 0) AS measured_jobs,
       avg(micros) FILTER (micros >= 0) / 1e6 AS avg_wait_seconds,
       max(micros) FILTER (micros >= 0) / 1e6 AS max_wait_seconds
FROM job
GROUP BY ALL

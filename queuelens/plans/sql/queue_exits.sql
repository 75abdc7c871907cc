WITH verdicts AS (
    SELECT repository, branch, pr_number, enqueued_at, last(upper(overall_state) ORDER BY sighting) AS verdict
    FROM $stay_entries
    GROUP BY ALL
)
SELECT repository, branch, (gone_at - INTERVAL 8 HOUR)::DATE AS date_pst, count(*) AS exits,
       count(*) FILTER (verdict = 'FAILURE') AS failing_exits,
       avg(epoch_us(gone_at) - epoch_us(enqueued_at)) / 6e7 AS avg_stay_minutes
FROM $pr_stays JOIN verdicts USING (repository, branch, pr_number, enqueued_at)
WHERE gone_at IS NOT NULL
GROUP BY ALL

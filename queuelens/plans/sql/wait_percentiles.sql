WITH weeks AS (
    SELECT repository, branch, date_trunc('week', enqueued_at - INTERVAL 8 HOUR)::DATE AS week_pst, count(*) AS stays,
           list_sort(list((epoch_us(last_seen) - epoch_us(enqueued_at)) / 1e6 / 60)) AS waits
    FROM $stays
    WHERE last_seen >= enqueued_at
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), list_avg(waits) AS avg_minutes, waits[stays // 2 + 1] AS p50_minutes,
       waits[9 * stays // 10 + 1] AS p90_minutes, waits[99 * stays // 100 + 1] AS p99_minutes, waits[-1] AS max_minutes
FROM weeks

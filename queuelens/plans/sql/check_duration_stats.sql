SELECT repository, check_name, count(*) AS runs, sum(micros) / 1e6 AS total_seconds, avg(micros) / 1e6 AS avg_seconds,
       list_sort(list(micros))[count(*) // 2 + 1] / 1e6 AS median_seconds,
       list_sort(list(micros))[95 * count(*) // 100 + 1] / 1e6 AS p95_seconds, max(micros) / 1e6 AS max_seconds
FROM $runs
GROUP BY ALL

WITH days AS (
    SELECT repository, check_name, (started_at - INTERVAL 8 HOUR)::DATE AS date_pst,
           count(*) AS runs, sum(micros) AS micros
    FROM $runs
    GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(sum(base.runs), 0)::BIGINT AS base_runs, sum(base.micros) AS base_micros
    FROM days AS today LEFT JOIN days AS base
        ON today.repository = base.repository AND today.check_name = base.check_name
        AND base.date_pst BETWEEN today.date_pst - 7 AND today.date_pst - 1
    GROUP BY ALL
)
SELECT repository, check_name, date_pst, runs, micros / 1e6 / runs AS avg_seconds, base_runs,
       base_micros / 1e6 / base_runs AS base_seconds,
       runs >= 3 AND base_runs >= 3 AND 2 * micros * base_runs > 3 * base_micros * runs AS is_slower
FROM compared

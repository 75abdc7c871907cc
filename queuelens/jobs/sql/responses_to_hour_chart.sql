WITH cells AS (
    SELECT repository, branch, (polled_at - INTERVAL 8 HOUR)::DATE AS date_pst,
           hour(polled_at - INTERVAL 8 HOUR) AS hour_pst, count(*) AS n,
           first(size ORDER BY polled_at, response_id) AS size
    FROM $fetches
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(24))::INT AS hour_pst FROM (SELECT DISTINCT repository, branch, date_pst FROM cells)
)
SELECT grid.*, (row_number() OVER (same_hour ORDER BY date_pst) - 1)::INT AS day_idx, coalesce(n, 0) AS polls,
       coalesce(size, 0) AS num_prs,
       num_prs > 0 AND num_prs = list_sort(list(num_prs) OVER same_hour)[count(*) OVER same_hour // 2 + 1]
           AS is_labelled
FROM grid LEFT JOIN cells USING (repository, branch, date_pst, hour_pst)
WINDOW same_hour AS (PARTITION BY repository, branch, hour_pst)

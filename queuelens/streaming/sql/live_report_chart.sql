WITH cells AS (
    SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder, date_pst::DATE AS date_pst,
           left(time_pst, 2)::INT AS hour_pst, count(*) AS n, first(num_prs ORDER BY file_path) AS size
    FROM $queue_report
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(24))::INT AS hour_pst FROM (SELECT DISTINCT folder, date_pst FROM cells)
), bars AS (
    SELECT grid.*, coalesce(n, 0) AS files, coalesce(size, 0) AS num_prs,
           list_sort(list(num_prs) OVER same_hour)[count(*) OVER same_hour // 2 + 1] AS median_prs
    FROM grid LEFT JOIN cells USING (folder, date_pst, hour_pst)
    WINDOW same_hour AS (PARTITION BY folder, hour_pst)
)
SELECT *, num_prs > 0 AND num_prs = median_prs AS is_labelled FROM bars

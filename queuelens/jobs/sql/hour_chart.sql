WITH cells AS (
    SELECT report_path, datetime_pst::DATE AS date_pst, hour(datetime_pst) AS hour_pst,
           arg_min(num_prs, line_no) AS size
    FROM $report_data
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(24))::INT AS hour_pst FROM (SELECT DISTINCT report_path, date_pst FROM cells)
)
SELECT grid.*, (row_number() OVER (same_hour ORDER BY date_pst) - 1)::INT AS day_idx,
       (count(*) OVER same_hour)::INT AS num_days, printf('%02d:00', hour_pst) AS hour_label,
       coalesce(size, 0) AS num_prs, list_sort(list(num_prs) OVER same_hour)[num_days // 2 + 1] AS median_prs,
       num_prs = median_prs AND num_prs > 0 AS is_labelled
FROM grid LEFT JOIN cells USING (report_path, date_pst, hour_pst)
WINDOW same_hour AS (PARTITION BY report_path, hour_pst)

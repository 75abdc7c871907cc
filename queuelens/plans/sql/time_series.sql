-- The points of one report column.
SELECT report_path, line_no, row_number() OVER (PARTITION BY report_path ORDER BY line_no) AS point_no,
       datetime_pst, strftime(datetime_pst, '%m/%d %H:%M') AS tick_label, $1
FROM $report_data
WHERE $1 IS NOT NULL

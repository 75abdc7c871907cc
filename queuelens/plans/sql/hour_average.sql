SELECT report_path, hour(datetime_pst)::INT AS hour_pst, strftime(datetime_pst, '%H:00') AS hour_label,
       count(*) AS polls, count(DISTINCT datetime_pst::DATE) AS num_days, avg(num_prs) AS avg_prs
FROM $report_data
GROUP BY ALL

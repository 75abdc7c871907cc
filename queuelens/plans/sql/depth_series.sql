SELECT * FROM $time_series(num_prs)

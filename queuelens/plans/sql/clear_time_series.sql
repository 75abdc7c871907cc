SELECT * FROM $time_series(estimated_clear_time_minutes)

SELECT * FROM $queue_report

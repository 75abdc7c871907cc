SELECT DISTINCT snapshot_id, entry_index, (epoch_us(taken_at) - epoch_us(enqueued_at)) / 1e6 AS waited_seconds,
       $wait_label(waited_seconds) AS time_in_queue
FROM queue_entries

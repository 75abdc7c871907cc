SELECT a.repository, a.branch, a.pr_number, a.enqueued_at, count(DISTINCT b.pr_number) AS prs_overtaken,
       min(a.taken_at) AS first_seen_ahead,
       max(epoch_us(a.enqueued_at) - epoch_us(b.enqueued_at)) / 1e6 / 60 AS max_lead_minutes
FROM $stay_entries AS a JOIN $stay_entries AS b USING (snapshot_id)
WHERE a.entry_index < b.entry_index AND a.enqueued_at > b.enqueued_at AND a.pr_number != b.pr_number
GROUP BY ALL

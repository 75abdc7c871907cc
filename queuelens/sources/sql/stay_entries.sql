-- Each entry of a stay once, with its number in the stay.
SELECT *, row_number() OVER (
           PARTITION BY repository, branch, pr_number, enqueued_at ORDER BY taken_at, snapshot_id, entry_index
       ) AS sighting
FROM (SELECT DISTINCT * FROM queue_entries)
WHERE pr_number IS NOT NULL AND enqueued_at IS NOT NULL

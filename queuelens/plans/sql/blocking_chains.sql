WITH RECURSIVE links AS (
    SELECT own.repository, own.branch, own.pr_number, own.enqueued_at, ahead.pr_number AS parent_number,
           ahead.enqueued_at AS parent_enqueued_at
    FROM $stay_entries AS own LEFT JOIN $stay_entries AS ahead
        ON ahead.snapshot_id = own.snapshot_id AND ahead.entry_index = own.entry_index - 1
        AND ahead.repository = own.repository AND ahead.branch = own.branch AND ahead.enqueued_at < own.enqueued_at
    WHERE own.sighting = 1
), chains AS (
    SELECT repository, branch, pr_number, enqueued_at, pr_number AS root_pr_number, enqueued_at AS root_enqueued_at,
           0 AS hops
    FROM links
    WHERE parent_number IS NULL
    UNION ALL
    SELECT links.repository, links.branch, links.pr_number, links.enqueued_at,
           root_pr_number, root_enqueued_at, hops + 1
    FROM links JOIN chains
        ON links.repository = chains.repository AND links.branch = chains.branch
        AND parent_number = chains.pr_number AND parent_enqueued_at = chains.enqueued_at
)
SELECT *, count(*) OVER (PARTITION BY repository, branch, root_pr_number, root_enqueued_at) AS chain_size FROM chains

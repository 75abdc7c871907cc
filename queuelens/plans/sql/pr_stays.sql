WITH stay AS (
    SELECT repository, branch, pr_number, enqueued_at, min(taken_at) AS first_seen,
           first(entry_index ORDER BY sighting) AS first_index, max(taken_at) AS last_seen,
           last(state ORDER BY sighting) AS last_state, last(author ORDER BY sighting) AS author,
           last(pr_title ORDER BY sighting) AS pr_title, count(*) AS sightings, count(DISTINCT commit_sha) AS commits
    FROM $stay_entries
    GROUP BY ALL
)
SELECT stay.*, (epoch_us(last_seen) - epoch_us(enqueued_at)) / 1e6 AS waited_seconds, poll.taken_at AS gone_at
FROM stay ASOF LEFT JOIN queue_snapshots AS poll
    ON stay.repository = poll.repository AND stay.branch = poll.branch AND stay.last_seen < poll.taken_at

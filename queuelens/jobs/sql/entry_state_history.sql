WITH starts AS (
    SELECT *, max(sighting) OVER (PARTITION BY repository, branch, pr_number, enqueued_at) AS final_sighting
    FROM $stay_entries
    QUALIFY [state, commit_sha, overall_state] IS DISTINCT FROM lag([state, commit_sha, overall_state]) OVER (
        PARTITION BY repository, branch, pr_number, enqueued_at ORDER BY sighting
    )
)
SELECT repository, branch, pr_number, enqueued_at, (row_number() OVER stay)::INT AS version_no, state, commit_sha,
       overall_state, taken_at AS valid_from, lead(taken_at) OVER stay AS valid_to,
       coalesce(lead(sighting) OVER stay, final_sighting + 1) - sighting AS sightings
FROM starts
WINDOW stay AS (PARTITION BY repository, branch, pr_number, enqueued_at ORDER BY sighting)

SELECT response_id, entry_index, check_index, coalesce(nullif(c.name, ''), c.context, 'Unknown') AS check_name,
       coalesce(c.status, c.state, 'UNKNOWN') AS status, c.conclusion AS conclusion, c.startedAt AS started_at,
       c.completedAt AS completed_at, coalesce(nullif(c.detailsUrl, ''), c.targetUrl) AS details_url
FROM (
    SELECT response_id, entry_index, unnest(checks) AS c, (generate_subscripts(checks, 1) - 1)::INT AS check_index
    FROM $listed_entries
)

SELECT repository, branch, count(*) AS responses, count(*) FILTER (total > size) AS cut_responses,
       coalesce(sum(total - size) FILTER (total > size), 0)::BIGINT AS hidden_entries, max(total) AS max_total_count,
       sum(size)::BIGINT AS listed_entries, sum(full_lists)::BIGINT AS full_check_lists
FROM (
    SELECT repository, branch, size, body.data.repository.mergeQueue.entries.totalCount AS total,
           len(list_filter(nodes, lambda n: len(n.headCommit.statusCheckRollup.contexts.nodes) >= 100)) AS full_lists
    FROM $fetches
    WHERE good
)
GROUP BY ALL

SELECT response_id, entry_index, repository, branch, polled_at, node.position AS queue_position, node.state AS state,
       node.pullRequest.number AS pr_number, node.pullRequest.title AS pr_title, node.pullRequest.url AS pr_url,
       node.pullRequest.author.login AS author, node.enqueuedAt AS enqueued_at,
       node.estimatedTimeToMerge AS estimated_time_to_merge_seconds, node.headCommit IS NOT NULL AS has_commit,
       node.headCommit.oid AS commit_sha, node.headCommit.commitUrl AS commit_url
FROM $listed_entries

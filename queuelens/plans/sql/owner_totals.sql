SELECT CASE grouping(o, r, b) WHEN 0 THEN 'branch' WHEN 1 THEN 'repository' WHEN 3 THEN 'owner' ELSE 'all' END AS scope,
       coalesce(o, '*') AS owner, coalesce(r, '*') AS repository, coalesce(b, '*') AS branch, count(*) AS entries,
       count(DISTINCT (repository, pr_number)) FILTER (pr_number IS NOT NULL) AS pull_requests,
       count(DISTINCT author) AS authors, avg(epoch_us(taken_at) - epoch_us(enqueued_at)) / 6e7 AS avg_waited_minutes
FROM (SELECT DISTINCT *, split_part(repository, '/', 1) AS o, repository AS r, branch AS b FROM queue_entries)
GROUP BY ROLLUP (o, r, b)

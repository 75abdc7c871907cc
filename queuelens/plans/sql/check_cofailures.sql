WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY repository, check_name) AS failed FROM $failures
)
SELECT repository, a.check_name AS check_a, b.check_name AS check_b, count(*) AS both_failed, a.failed AS a_failed,
       b.failed AS b_failed, count(*) / (a.failed + b.failed - count(*)) AS overlap
FROM counted AS a JOIN counted AS b USING (repository, commit_sha)
WHERE a.check_name < b.check_name
GROUP BY repository, a.check_name, b.check_name, a.failed, b.failed
HAVING count(*) >= 2

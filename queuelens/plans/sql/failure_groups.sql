WITH RECURSIVE names AS (
    SELECT repository, check_name, count(*) AS failed_commits FROM $failures GROUP BY ALL
), links AS (
    SELECT repository, unnest([check_a, check_b]) AS member, unnest([check_b, check_a]) AS neighbour
    FROM $check_cofailures
    WHERE 5 * both_failed >= a_failed + b_failed - both_failed
), reached AS (
    SELECT *, check_name AS member FROM names
    UNION
    SELECT repository, check_name, failed_commits, neighbour FROM reached JOIN links USING (repository, member)
)
SELECT repository, check_name, min(member) AS group_name, count(*) AS group_size, failed_commits
FROM reached
GROUP BY ALL

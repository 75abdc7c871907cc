SELECT * FROM (
    SELECT snapshot_id, 'repeated_snapshots' AS problem, count(*) - 1 AS amount FROM queue_snapshots GROUP BY 1
    UNION ALL
    SELECT snapshot_id, 'repeated_entries', count(*) - count(DISTINCT entry_index) FROM queue_entries GROUP BY 1
    UNION ALL
    SELECT snapshot_id, 'repeated_checks', count(*) - count(DISTINCT (entry_index, check_index))
    FROM entry_checks GROUP BY 1
    UNION ALL
    SELECT snapshot_id, 'orphan_entries', count(DISTINCT entry_index)
    FROM queue_entries ANTI JOIN queue_snapshots USING (snapshot_id) GROUP BY 1
    UNION ALL
    SELECT snapshot_id, 'orphan_checks', count(DISTINCT (entry_index, check_index))
    FROM entry_checks ANTI JOIN queue_entries USING (snapshot_id, entry_index) GROUP BY 1
    UNION ALL
    SELECT snapshot_id, 'total_mismatch', max(total_prs) - count(DISTINCT entry_index)
    FROM queue_snapshots LEFT JOIN queue_entries USING (snapshot_id) GROUP BY 1
)
WHERE amount != 0

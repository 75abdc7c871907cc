-- Each snapshot that states a size, once.
SELECT DISTINCT *, taken_at - INTERVAL 8 HOUR AS pst FROM queue_snapshots WHERE total_prs IS NOT NULL

-- The files named like snapshots, with their document and the reason to skip them, if any.
WITH named AS (
    SELECT *, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
           CASE WHEN json_valid(content) THEN content END::JSON AS tree
    FROM snapshot_files
    WHERE regexp_matches(file_path, '(^|/)merge_queue_[^/]*\.json$')
), levels AS (
    SELECT *, json_extract(tree, '$.entries[*]') AS entries, json_extract(tree, '$.entries[*].ci_status') AS statuses,
           json_extract(tree, '$.entries[*].ci_status.checks[*]') AS checks
    FROM named
), typed AS (
    SELECT * EXCLUDE (entries, statuses, checks),
           json_type(tree, ['timestamp', 'repository', 'branch'])
           || flatten([json_type(e, ['state', 'pr_title', 'pr_url', 'author', 'enqueued_at']) FOR e IN entries])
           || flatten([json_type(e, ['time_in_queue', '$.commit.sha', '$.commit.url']) FOR e IN entries])
           || flatten([json_type(s, ['overall_state', 'ci_started_at']) FOR s IN statuses])
           || flatten([json_type(c, ['name', 'status', 'conclusion', 'started_at', 'completed_at', 'details_url'])
                       FOR c IN checks]) AS text_types,
           flatten([json_type(e, ['$', 'commit', 'ci_status']) FOR e IN entries])
           || [json_type(c) FOR c IN checks] AS object_types,
           [json_type(tree, 'entries')] || [json_type(s, 'checks') FOR s IN statuses] AS list_types,
           [json_extract(tree, 'total_prs')]
           || flatten([json_extract(e, ['position', 'pr_number', 'estimated_time_to_merge_seconds']) FOR e IN entries])
           || flatten([json_extract(s, ['total_checks', 'running', 'completed', 'queued']) FOR s IN statuses]) AS counts
    FROM levels
), parsed AS (
    SELECT *, json_transform(tree, '{
        "timestamp": "VARCHAR", "repository": "VARCHAR", "branch": "VARCHAR", "total_prs": "BIGINT",
        "entries": [{
            "enqueued_at": "VARCHAR", "estimated_time_to_merge_seconds": "BIGINT",
            "ci_status": {
                "ci_started_at": "VARCHAR", "total_checks": "BIGINT", "running": "BIGINT", "completed": "BIGINT",
                "queued": "BIGINT",
                "checks": [{"status": "VARCHAR", "started_at": "VARCHAR", "completed_at": "VARCHAR"}]
            }
        }]
    }') AS doc
    FROM typed
)
SELECT file_path, folder, modified_at, content, doc, $instant(stamp) AS taken_at, $instant(start_text) AS ci_start,
       CASE
           WHEN regexp_full_match(coalesce(content, ''), '[ \t\r\n]*') THEN 'empty'
           WHEN json_type(tree) IS DISTINCT FROM 'OBJECT'
               OR NOT list_has_all(['VARCHAR', 'NULL'], text_types)
               OR NOT list_has_all(['OBJECT', 'NULL'], object_types)
               OR NOT list_has_all(['ARRAY', 'NULL'], list_types)
               OR list_bool_or([
                   json_type(n) != 'NULL' AND (json_type(n) NOT LIKE '%BIGINT' OR try_cast(n AS BIGINT) IS NULL)
                   FOR n IN counts
               ]) THEN 'malformed'
           WHEN coalesce(stamp, '') = '' THEN 'no_timestamp'
           WHEN taken_at IS NULL THEN 'bad_timestamp'
           WHEN start_text != '' AND ci_start IS NULL THEN 'bad_ci_start'
       END AS reason
FROM (SELECT *, doc.timestamp AS stamp, doc.entries[1].ci_status.ci_started_at AS start_text FROM parsed)

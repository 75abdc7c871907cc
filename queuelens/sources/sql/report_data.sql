-- The data lines of the reports, typed.
SELECT report_path, line_no, try_cast(field[1] || ' ' || field[2] AS TIMESTAMP) AS datetime_pst,
       try_cast(field[3] AS BIGINT) AS num_prs, try_cast(field[4] AS DOUBLE) AS estimated_clear_time_minutes,
       try_cast(field[5] AS DOUBLE) AS top_job_ci_runtime_minutes
FROM (SELECT *, string_split(regexp_replace(line_text, '\r$', ''), ',') AS field FROM report_lines)
WHERE len(field) = 5
  AND regexp_full_match(field[1], '\d{4}-\d\d-\d\d') AND left(field[1], 4) != '0000'
  AND regexp_full_match(field[2], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
  AND regexp_full_match(field[3], '-?\d+')
  AND regexp_full_match(field[4], '(-?\d+(\.\d+)?([eE][+-]?\d+)?)?')
  AND regexp_full_match(field[5], '(-?\d+(\.\d+)?([eE][+-]?\d+)?)?')
  AND datetime_pst IS NOT NULL AND num_prs IS NOT NULL

-- The UTC instant that a text names, or null if it is not readable.
CASE WHEN regexp_full_match($1,
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
) AND left($1, 4) != '0000' THEN
    try_cast(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    - coalesce(try_cast(ltrim(regexp_extract($1, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
END

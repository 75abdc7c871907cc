-- The label of a wait given in seconds.
CASE
    WHEN $1 / 3600 < 1 THEN trunc($1 / 60)::BIGINT || ' minutes'
    WHEN $1 / 3600 < 24 THEN printf('%.1f hours', $1 / 3600)
    ELSE printf('%.1f days', $1 / 3600 / 24)
END

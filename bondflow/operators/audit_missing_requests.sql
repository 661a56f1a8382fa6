-- Request rows whose ISIN never reached the post log.
SELECT pos, isin FROM requests
WHERE isin IS NOT NULL AND isin NOT IN (SELECT isin FROM post_log WHERE isin IS NOT NULL)

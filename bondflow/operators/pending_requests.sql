-- Requested ISINs not in the issue table, with their first position.
SELECT isin, min(pos) AS pos FROM requests
WHERE isin IS NOT NULL AND isin NOT IN (SELECT isin FROM issues WHERE isin IS NOT NULL)
GROUP BY isin

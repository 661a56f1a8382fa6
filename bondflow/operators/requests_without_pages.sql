-- Requested ISINs the issue table lacks and no register page covers.
SELECT isin, min(pos) AS pos, count(*) AS n_requests FROM requests
WHERE isin IS NOT NULL
  AND isin NOT IN (SELECT isin FROM issues WHERE isin IS NOT NULL)
  AND isin NOT IN (SELECT isin FROM issue_pages WHERE isin IS NOT NULL)
GROUP BY isin

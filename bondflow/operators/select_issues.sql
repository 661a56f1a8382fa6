-- Requested ISINs with a page whose code was granted in 2023, with the earliest such date.
SELECT p.isin, min(p.code_grant_date) AS code_grant_date
FROM issue_pages p
WHERE p.code_grant_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
  AND p.isin IN (SELECT isin FROM requests WHERE isin IS NOT NULL)
GROUP BY p.isin

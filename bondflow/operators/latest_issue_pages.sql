-- The latest page of each ISIN (ties: greatest HTML) and how often it was fetched.
SELECT isin, code_grant_date, fetched_at, html, n_fetches FROM (
  SELECT *, count(*) OVER (PARTITION BY isin) AS n_fetches,
         row_number() OVER (PARTITION BY isin ORDER BY fetched_at DESC, html DESC) AS rn
  FROM issue_pages
) WHERE rn = 1

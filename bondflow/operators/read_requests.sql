-- Distinct requested ISINs with their first position and number of requests.
SELECT isin, min(pos) AS pos, count(*) AS n_requests FROM requests WHERE isin IS NOT NULL GROUP BY isin

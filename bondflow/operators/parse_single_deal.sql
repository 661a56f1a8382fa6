-- For every requested ISIN, its deal's tranches in order, with deal fields from the requested row.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), k AS (
  SELECT isin, issuer_name, listing_date, regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_key,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM f
), d AS (
  SELECT *, replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem FROM k
), r AS (
  SELECT d.* FROM d WHERE d.isin IN (SELECT isin FROM requests WHERE isin IS NOT NULL)
)
SELECT r.isin AS requested_isin, m.isin,
  (row_number() OVER (PARTITION BY r.isin ORDER BY m.series, m.isin) - 1)::INTEGER AS tranche_no,
  r.issuer_name AS deal_issuer_name, r.listing_date AS deal_listing_date
FROM r JOIN d m ON m.issuer_key = r.issuer_key AND m.listing_date = r.listing_date AND m.series_stem = r.series_stem

-- Deals: first row per ISIN, grouped by bracket-free issuer, listing date text and series stem.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), k AS (
  SELECT isin, regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_name, listing_date,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM f WHERE listing_date IS NOT NULL
), d AS (
  SELECT *, replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem FROM k
)
SELECT issuer_name, listing_date, series_stem,
       list(isin ORDER BY series, isin)[1] AS lead_isin,
       list(isin ORDER BY series, isin) AS isins,
       count(*)::INTEGER AS n_tranches
FROM d GROUP BY ALL

-- Each deal member's 0-based position (series as text, then ISIN) and the deal's lead ISIN.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), k AS (
  SELECT isin, regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_key, listing_date,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM f WHERE listing_date IS NOT NULL
), d AS (
  SELECT *, replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem FROM k
)
SELECT isin,
       first_value(isin) OVER w AS lead_isin,
       (row_number() OVER w - 1)::INTEGER AS tranche_no
FROM d
WINDOW w AS (PARTITION BY issuer_key, listing_date, series_stem ORDER BY series, isin
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)

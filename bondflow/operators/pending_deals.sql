-- Every tranche of deals that have an ISIN missing from the post log.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), k AS (
  SELECT isin, regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_key, listing_date,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM f WHERE listing_date IS NOT NULL
), d AS (
  SELECT *, replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem,
         isin NOT IN (SELECT isin FROM post_log WHERE isin IS NOT NULL) AS missing
  FROM k
), n AS (
  SELECT isin, first_value(isin) OVER w AS lead_isin, bool_or(missing) OVER w AS pending
  FROM d WINDOW w AS (PARTITION BY issuer_key, listing_date, series_stem ORDER BY series, isin
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT isin, lead_isin FROM n WHERE pending

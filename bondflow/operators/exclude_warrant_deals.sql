-- Every deal tranche, excluded (number -1) when the deal's lead is a bond with detachable warrants.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), k AS (
  SELECT isin, special_bond_type, regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_key, listing_date,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM f WHERE listing_date IS NOT NULL
), d AS (
  SELECT *, replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem FROM k
), n AS (
  SELECT isin, first_value(isin) OVER w AS lead_isin,
         coalesce(contains(first_value(special_bond_type) OVER w, '일반채권 -분리형BW'), false) AS excluded
  FROM d WINDOW w AS (PARTITION BY issuer_key, listing_date, series_stem ORDER BY series, isin
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT isin, lead_isin, excluded, CASE WHEN excluded THEN -1 END::BIGINT AS deal_number FROM n

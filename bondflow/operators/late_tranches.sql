-- Deal tranches missing from the post log while another tranche of the deal is logged.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), k AS (
  SELECT isin, regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_key, listing_date,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM f WHERE listing_date IS NOT NULL
), lg AS (
  SELECT isin, min(lead_isin) AS logged_lead FROM post_log GROUP BY isin
), d AS (
  SELECT k.*, replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem, lg.logged_lead,
         lg.isin IS NOT NULL AS logged
  FROM k LEFT JOIN lg ON k.isin = lg.isin
), n AS (
  SELECT isin, logged, first_value(isin) OVER w AS lead_isin, min(logged_lead) OVER w AS deal_logged_lead
  FROM d WINDOW w AS (PARTITION BY issuer_key, listing_date, series_stem ORDER BY series, isin
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT isin, lead_isin AS deal_lead_isin, deal_logged_lead AS logged_lead_isin FROM n
WHERE NOT logged AND deal_logged_lead IS NOT NULL

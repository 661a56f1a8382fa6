-- Deals, tranches, issued millions and floating share per bracket-free issuer and lead listing year.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), k AS (
  SELECT *, regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_key,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM f WHERE listing_date IS NOT NULL
), d AS (
  SELECT *, replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem FROM k
), n AS (
  SELECT *, first_value(isin) OVER w AS lead_isin, year(first_value(CASE WHEN regexp_full_match(listing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(listing_date, '%Y-%m-%d')::DATE END) OVER w) AS yr
  FROM d WINDOW w AS (PARTITION BY issuer_key, listing_date, series_stem ORDER BY series, isin
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT issuer_key AS issuer_name, yr::INTEGER AS year, count(DISTINCT lead_isin) AS n_deals, count(*) AS n_tranches,
  sum(CASE WHEN regexp_full_match(replace(issue_size, ',', ''), '\s*[+-]?[0-9]+\s*') THEN round(try_cast(trim(replace(issue_size, ',', '')) AS DECIMAL(20,0)) * 0.000001, 2)::DECIMAL(18,2) END)::DECIMAL(28,2) AS total_millions,
  avg(CASE WHEN coalesce(contains(special_issuance_conditions, '%') AND NOT contains(special_issuance_conditions, '^'), false)
      THEN 1.0 ELSE 0.0 END)::DOUBLE AS floating_share
FROM n WHERE yr IS NOT NULL GROUP BY issuer_key, yr

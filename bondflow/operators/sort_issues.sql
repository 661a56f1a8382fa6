-- Every issue row's 0-based rank by issuer name, listing date and series as text (nulls last), then position.
WITH s AS (
  SELECT pos, isin, issuer_name, listing_date,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM issues
)
SELECT pos, isin, issuer_name, listing_date, series,
       row_number() OVER (ORDER BY issuer_name ASC NULLS LAST, listing_date ASC NULLS LAST, series ASC NULLS LAST, pos) - 1 AS sort_no
FROM s

-- Series, suffix and stem of every issue row's Korean title.
WITH s AS (
  SELECT pos, isin,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM issues
)
SELECT pos, isin, series, substr(series, 4) AS series_suffix,
       replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem
FROM s

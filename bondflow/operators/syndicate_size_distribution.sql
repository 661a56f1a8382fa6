-- Tranches per listing year and distinct cleaned bookrunner and co-manager counts.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), d AS (
  SELECT year(CASE WHEN regexp_full_match(listing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(listing_date, '%Y-%m-%d')::DATE END) AS yr, CASE WHEN bookrunners IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(bookrunners, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bookrunners AS VARCHAR[]) END AS bn, CASE WHEN bkr_parts IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(bkr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bkr_parts AS VARCHAR[]) END AS bp,
         CASE WHEN comanagers IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(comanagers, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(comanagers AS VARCHAR[]) END AS cn, CASE WHEN cmgr_parts IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(cmgr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(cmgr_parts AS VARCHAR[]) END AS cp
  FROM f
)
SELECT yr::INTEGER AS year,
  len(list_distinct(list_transform(bn, lambda x: regexp_replace(x, '㈜|\n+|[(\[].*?[)\]]', '', 'g'))))::INTEGER AS n_bookrunners,
  len(list_distinct(list_transform(cn, lambda x: regexp_replace(x, '㈜|\n+|[(\[].*?[)\]]', '', 'g'))))::INTEGER AS n_comanagers,
  count(*) AS n_tranches
FROM d WHERE yr IS NOT NULL AND bn IS NOT NULL AND bp IS NOT NULL AND cn IS NOT NULL AND cp IS NOT NULL
GROUP BY ALL

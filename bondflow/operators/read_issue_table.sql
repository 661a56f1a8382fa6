-- The four list columns decoded; a row with any undecodable list has ok false and null lists.
WITH d AS (
  SELECT pos, isin, CASE WHEN bookrunners IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(bookrunners, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bookrunners AS VARCHAR[]) END AS bn, CASE WHEN bkr_parts IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(bkr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bkr_parts AS VARCHAR[]) END AS bp, CASE WHEN comanagers IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(comanagers, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(comanagers AS VARCHAR[]) END AS cn, CASE WHEN cmgr_parts IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(cmgr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(cmgr_parts AS VARCHAR[]) END AS cp FROM issues
)
SELECT pos, isin,
  CASE WHEN ok THEN bn END AS bookrunners, CASE WHEN ok THEN bp END AS bkr_parts,
  CASE WHEN ok THEN cn END AS comanagers, CASE WHEN ok THEN cp END AS cmgr_parts, ok
FROM (SELECT *, bn IS NOT NULL AND bp IS NOT NULL AND cn IS NOT NULL AND cp IS NOT NULL AS ok FROM d)

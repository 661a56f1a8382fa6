-- Issue rows deal building cannot use, with the first failing check.
WITH d AS (
  SELECT pos, isin, special_issuance_conditions AS c,
    CASE WHEN regexp_full_match(listing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(listing_date, '%Y-%m-%d')::DATE END AS ld, CASE WHEN regexp_full_match(settlement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(settlement_date, '%Y-%m-%d')::DATE END AS sd, CASE WHEN regexp_full_match(replace(issue_size, ',', ''), '\s*[+-]?[0-9]+\s*') THEN round(try_cast(trim(replace(issue_size, ',', '')) AS DECIMAL(20,0)) * 0.000001, 2)::DECIMAL(18,2) END AS size_m,
    (CASE WHEN bookrunners IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(bookrunners, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bookrunners AS VARCHAR[]) END) IS NOT NULL AND (CASE WHEN bkr_parts IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(bkr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bkr_parts AS VARCHAR[]) END) IS NOT NULL
      AND (CASE WHEN comanagers IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(comanagers, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(comanagers AS VARCHAR[]) END) IS NOT NULL AND (CASE WHEN cmgr_parts IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(cmgr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(cmgr_parts AS VARCHAR[]) END) IS NOT NULL AS lists_ok
  FROM issues
), r AS (
  SELECT pos, isin, CASE
    WHEN ld IS NULL THEN 'listing_date'
    WHEN sd IS NULL THEN 'settlement_date'
    WHEN size_m IS NULL THEN 'issue_size'
    WHEN coalesce(contains(c, '%') AND NOT contains(c, '^'), false)
         AND try_cast(nullif(regexp_extract(c, '(?s)^[^%]*?([0-9.]*)%', 1), '') AS DECIMAL(12,6)) IS NULL THEN 'margin'
    WHEN NOT lists_ok THEN 'lists' END AS reason
  FROM d
)
SELECT pos, isin, reason FROM r WHERE reason IS NOT NULL

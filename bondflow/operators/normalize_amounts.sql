-- Issue sizes and member amounts (bookrunner amounts, then co-manager amounts) in won and millions.
WITH l AS (
  SELECT pos, issue_size,
    CASE WHEN bkr_parts IN ('[]', '[[]]') THEN []::VARCHAR[]
         WHEN regexp_full_match(bkr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bkr_parts AS VARCHAR[]) END AS bp,
    CASE WHEN cmgr_parts IN ('[]', '[[]]') THEN []::VARCHAR[]
         WHEN regexp_full_match(cmgr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(cmgr_parts AS VARCHAR[]) END AS cp,
    CASE WHEN bookrunners IN ('[]', '[[]]') OR regexp_full_match(bookrunners, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN 1 END AS ok1,
    CASE WHEN comanagers IN ('[]', '[[]]') OR regexp_full_match(comanagers, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN 1 END AS ok2
  FROM issues
), sizes AS (
  SELECT pos, 'size' AS kind, NULL::INTEGER AS elem_no,
    CASE WHEN regexp_full_match(replace(issue_size, ',', ''), '\s*[+-]?[0-9]+\s*')
         THEN try_cast(trim(replace(issue_size, ',', '')) AS DECIMAL(20,0)) END AS won
  FROM l
), elems AS (
  SELECT pos, (g.i - 1)::INTEGER AS elem_no, list_concat(bp, cp)[g.i] AS a
  FROM l, generate_series(1, len(list_concat(bp, cp))) AS g(i)
  WHERE bp IS NOT NULL AND cp IS NOT NULL AND ok1 = 1 AND ok2 = 1
), members AS (
  SELECT pos, 'member' AS kind, elem_no,
    coalesce(
      CASE WHEN regexp_full_match(replace(a, ',', ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(replace(a, ',', '')) AS DECIMAL(20,0)) END,
      CASE WHEN regexp_full_match(regexp_replace(replace(a, ',', ''), '(?s).$', ''), '\s*[+-]?[0-9]+\s*')
           THEN try_cast(trim(regexp_replace(replace(a, ',', ''), '(?s).$', '')) AS DECIMAL(20,0)) END,
      0::DECIMAL(20,0)) AS won
  FROM elems
)
SELECT pos, kind, elem_no, won, round(won * 0.000001, 2)::DECIMAL(18,2) AS millions FROM sizes
UNION ALL
SELECT pos, kind, elem_no, won, round(won * 0.000001, 2)::DECIMAL(18,2) AS millions FROM members

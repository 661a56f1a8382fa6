-- One member per tranche, role and cleaned bank name: first position, amount of the last.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), l AS (
  SELECT isin,
    CASE WHEN bookrunners IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(bookrunners, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bookrunners AS VARCHAR[]) END AS bn,
    CASE WHEN bkr_parts IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(bkr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bkr_parts AS VARCHAR[]) END AS bp,
    CASE WHEN comanagers IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(comanagers, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(comanagers AS VARCHAR[]) END AS cn,
    CASE WHEN cmgr_parts IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(cmgr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(cmgr_parts AS VARCHAR[]) END AS cp,
    CASE WHEN regexp_full_match(replace(issue_size, ',', ''), '\s*[+-]?[0-9]+\s*')
         THEN round(try_cast(trim(replace(issue_size, ',', '')) AS DECIMAL(20,0)) * 0.000001, 2)::DECIMAL(18,2) END AS size_m
  FROM f
), ok AS (
  SELECT *, greatest(len(bn), len(bp)) AS nb FROM l
  WHERE bn IS NOT NULL AND bp IS NOT NULL AND cn IS NOT NULL AND cp IS NOT NULL AND size_m IS NOT NULL
), m AS (
  SELECT isin, 'bookrunner' AS role, (g.i - 1)::INTEGER AS row_no, bn[g.i] AS name, bp[g.i] AS a, size_m, len(bp) AS n_bp
  FROM ok, generate_series(1, nb) AS g(i) WHERE nb > 0
  UNION ALL
  SELECT isin, 'comanager', (nb + g.i - 1)::INTEGER, cn[g.i], cp[g.i], size_m, len(bp)
  FROM ok, generate_series(1, greatest(len(cn), len(cp))) AS g(i) WHERE greatest(len(cn), len(cp)) > 0
), w AS (
  SELECT *, CASE WHEN a IS NULL THEN NULL ELSE round(coalesce(
      CASE WHEN regexp_full_match(replace(a, ',', ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(replace(a, ',', '')) AS DECIMAL(20,0)) END,
      CASE WHEN regexp_full_match(regexp_replace(replace(a, ',', ''), '(?s).$', ''), '\s*[+-]?[0-9]+\s*')
           THEN try_cast(trim(regexp_replace(replace(a, ',', ''), '(?s).$', '')) AS DECIMAL(20,0)) END,
      0) * 0.000001, 2)::DECIMAL(18,2) END AS millions
  FROM m
), r AS (
  SELECT *, (n_bp = 0 OR coalesce(sum(millions) OVER (PARTITION BY isin), 0) = size_m) AS reconciled FROM w
), c AS (
  SELECT isin, role, row_no, regexp_replace(name, '㈜|\n+|[(\[].*?[)\]]', '', 'g') AS clean,
         CASE WHEN reconciled THEN millions END AS participation
  FROM r WHERE name IS NOT NULL
)
SELECT isin, role, clean AS name, min(row_no)::INTEGER AS row_no, arg_max_null(participation, row_no) AS participation
FROM c GROUP BY isin, role, clean

-- Per deal: lead, bracket-free issuer, lead pricing date, tranche count, total size, reconciled tranches.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), k AS (
  SELECT *, regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_key,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM f WHERE listing_date IS NOT NULL
), d AS (
  SELECT *, replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem FROM k
), n AS (
  SELECT *, first_value(isin) OVER w AS lead_isin, row_number() OVER w - 1 AS tranche_no
  FROM d WINDOW w AS (PARTITION BY issuer_key, listing_date, series_stem ORDER BY series, isin
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), l AS (
  SELECT *,
    CASE WHEN bkr_parts IN ('[]', '[[]]') THEN []::VARCHAR[]
         WHEN regexp_full_match(bkr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]')
         THEN try_cast(bkr_parts AS VARCHAR[]) END AS bp,
    CASE WHEN cmgr_parts IN ('[]', '[[]]') THEN []::VARCHAR[]
         WHEN regexp_full_match(cmgr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]')
         THEN try_cast(cmgr_parts AS VARCHAR[]) END AS cp,
    CASE WHEN regexp_full_match(replace(issue_size, ',', ''), '\s*[+-]?[0-9]+\s*')
         THEN round(try_cast(trim(replace(issue_size, ',', '')) AS DECIMAL(20,0)) * 0.000001, 2)::DECIMAL(18,2) END AS size_m,
    CASE WHEN regexp_full_match(settlement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(settlement_date, '%Y-%m-%d')::DATE END AS settle
  FROM n
), l2 AS (
  SELECT *,
    (bookrunners IN ('[]', '[[]]') OR regexp_full_match(bookrunners, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]'))
      AND (comanagers IN ('[]', '[[]]') OR regexp_full_match(comanagers, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]')) AS names_ok
  FROM l
), m AS (
  SELECT l.isin, sum(
    round(coalesce(
      CASE WHEN regexp_full_match(replace(u.a, ',', ''), '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(replace(u.a, ',', '')) AS DECIMAL(20,0)) END,
      CASE WHEN regexp_full_match(regexp_replace(replace(u.a, ',', ''), '(?s).$', ''), '\s*[+-]?[0-9]+\s*')
           THEN try_cast(trim(regexp_replace(replace(u.a, ',', ''), '(?s).$', '')) AS DECIMAL(20,0)) END,
      0) * 0.000001, 2)) AS members_m
  FROM l2 l, unnest(list_concat(l.bp, l.cp)) AS u(a)
  WHERE l.names_ok
  GROUP BY l.isin
), t AS (
  SELECT l.*, CASE WHEN l.size_m IS NULL OR l.bp IS NULL OR l.cp IS NULL OR NOT l.names_ok THEN NULL
                   WHEN len(l.bp) = 0 THEN true
                   ELSE coalesce(m.members_m, 0) = l.size_m END AS reconciled
  FROM l2 l LEFT JOIN m USING (isin)
)
SELECT lead_isin,
       first(issuer_key) AS issuer_name,
       max(CASE WHEN tranche_no = 0 THEN settle - CASE isodow(settle) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END END) AS pricing_date,
       count(*)::INTEGER AS n_tranches,
       sum(size_m)::DECIMAL(28,2) AS total_millions,
       sum(CASE WHEN size_m IS NOT NULL AND reconciled = false THEN 0 ELSE 1 END)::INTEGER AS n_reconciled
FROM t GROUP BY lead_isin

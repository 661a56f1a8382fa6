-- One parse-log row per deal ISIN with all notes of its deal, in order.
WITH l AS (
  SELECT issuer_name, principal_paying_agency,
    CASE WHEN bookrunners IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(bookrunners, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bookrunners AS VARCHAR[]) END AS bn,
    CASE WHEN comanagers IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(comanagers, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(comanagers AS VARCHAR[]) END AS cn,
    (bkr_parts IN ('[]', '[[]]') OR regexp_full_match(bkr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]'))
      AND (cmgr_parts IN ('[]', '[[]]') OR regexp_full_match(cmgr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]')) AS parts_ok
  FROM issues
), raw AS (
  SELECT 'issuer' AS kind, issuer_name AS name FROM l
  UNION SELECT 'agent', principal_paying_agency FROM l
  UNION SELECT 'bank', unnest(list_concat(bn, cn)) FROM l WHERE bn IS NOT NULL AND cn IS NOT NULL AND parts_ok
), n AS (
  SELECT kind, name,
    CASE WHEN kind = 'issuer' THEN regexp_replace(name, '[(\[].*?[)\]]', '', 'g')
         ELSE regexp_replace(name, '㈜|\n+|[(\[].*?[)\]]', '', 'g') END AS clean_name
  FROM raw WHERE name IS NOT NULL
), da AS (
  SELECT name, min(alias) AS alias FROM aliases WHERE kind = 'directory' GROUP BY name
), lk AS (
  SELECT DISTINCT clean_name AS name, regexp_replace(clean_name, '㈜|\n', '', 'g') AS bare FROM n
), ph AS (
  SELECT lk.name, CASE WHEN length(bare) <= 2 THEN da.alias ELSE bare END AS phrase FROM lk LEFT JOIN da ON da.name = lk.bare
), ph2 AS (
  SELECT ph.*, da.alias AS retry FROM ph LEFT JOIN da ON da.name = ph.phrase WHERE length(phrase) > 2
), act AS (
  SELECT * FROM companies WHERE is_active
), first_hit AS (
  SELECT p.name, c.company_id, c.proper_name, c.country_id, false AS via_alias
  FROM ph2 p JOIN act c ON starts_with(lower(c.proper_name), lower(p.phrase)) OR starts_with(lower(c.local_name), lower(p.phrase))
), cands AS (
  FROM first_hit UNION ALL
  SELECT p.name, c.company_id, c.proper_name, c.country_id, true AS via_alias
  FROM ph2 p JOIN act c ON starts_with(lower(c.proper_name), lower(p.retry)) OR starts_with(lower(c.local_name), lower(p.retry))
  WHERE p.name NOT IN (SELECT name FROM first_hit)
), compared AS (
  SELECT kind, n.name, company_id, proper_name = CASE WHEN kind = 'agent' THEN n.name ELSE clean_name END AS exact
  FROM n JOIN cands ON cands.name = clean_name WHERE country_id = 119
), best AS (
  SELECT kind, name,
    CASE WHEN count(*) FILTER (WHERE exact) = 1 THEN min(company_id) FILTER (WHERE exact) ELSE min(company_id) END AS company_id
  FROM compared GROUP BY kind, name
), f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), ml AS (
  SELECT isin, CASE WHEN bookrunners IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(bookrunners, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bookrunners AS VARCHAR[]) END AS bn, CASE WHEN bkr_parts IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(bkr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(bkr_parts AS VARCHAR[]) END AS bp, CASE WHEN comanagers IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(comanagers, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(comanagers AS VARCHAR[]) END AS cn, CASE WHEN cmgr_parts IN ('[]', '[[]]') THEN []::VARCHAR[] WHEN regexp_full_match(cmgr_parts, '\[\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*(?:,\s*(?:''[^''\\]*''|"[^"\\]*")\s*)*)?\]') THEN try_cast(cmgr_parts AS VARCHAR[]) END AS cp,
    CASE WHEN regexp_full_match(replace(issue_size, ',', ''), '\s*[+-]?[0-9]+\s*')
         THEN round(try_cast(trim(replace(issue_size, ',', '')) AS DECIMAL(20,0)) * 0.000001, 2)::DECIMAL(18,2) END AS size_m
  FROM f
), ok AS (
  SELECT *, greatest(len(bn), len(bp)) AS nb FROM ml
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
), fr AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), tk AS (
  SELECT isin, regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_key, listing_date
  FROM fr WHERE listing_date IS NOT NULL
), ids AS (
  SELECT n.kind, n.name, coalesce(b.company_id, -1) AS company_id FROM n LEFT JOIN best b ON b.kind = n.kind AND b.name = n.name
), r AS (
  SELECT *, (n_bp = 0 OR coalesce(sum(millions) OVER (PARTITION BY isin), 0) = size_m) AS reconciled FROM w
), d AS (
  SELECT isin, role, regexp_replace(name, '㈜|\n+|[(\[].*?[)\]]', '', 'g') AS clean, min(row_no) AS row_no,
         arg_max_null(CASE WHEN reconciled THEN millions END, row_no) AS participation, arg_min(name, row_no) AS raw_name
  FROM r WHERE name IS NOT NULL GROUP BY isin, role, clean
), dm AS (
  SELECT d.*, coalesce(ids.company_id, -1) AS company_id FROM d LEFT JOIN ids ON ids.kind = 'bank' AND ids.name = d.raw_name
), hb AS (
  SELECT isin FROM dm WHERE role = 'bookrunner' GROUP BY isin
)
, nt AS (
  SELECT fr.isin, fr.issuer_name, fr.principal_paying_agency,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series,
         regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_key, listing_date
  FROM fr WHERE listing_date IS NOT NULL
), nt2 AS (
  SELECT *, replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem FROM nt
), num AS (
  SELECT *, first_value(isin) OVER w AS lead_isin, row_number() OVER w - 1 AS tranche_no
  FROM nt2 WINDOW w AS (PARTITION BY issuer_key, listing_date, series_stem ORDER BY series, isin
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), ms AS (
  SELECT dm.*, row_number() OVER (PARTITION BY dm.isin ORDER BY CASE WHEN role = 'bookrunner' THEN 0 ELSE 1 END, row_no) - 1 AS member_no
  FROM dm JOIN hb ON hb.isin = dm.isin
), notes AS (
  SELECT num.lead_isin, 0 AS g, 0 AS t, 0 AS m, 'cannot find issuer comanpy id ' || coalesce(num.issuer_name, '') AS note
  FROM num LEFT JOIN ids ON ids.kind = 'issuer' AND ids.name = num.issuer_name
  WHERE num.tranche_no = 0 AND coalesce(ids.company_id, -1) = -1
  UNION ALL
  SELECT num.lead_isin, 1, 0, 0, 'cannot find principal_paying_agency_id ' || coalesce(num.principal_paying_agency, '')
  FROM num LEFT JOIN ids ON ids.kind = 'agent' AND ids.name = num.principal_paying_agency
  WHERE num.tranche_no = 0 AND coalesce(ids.company_id, -1) = -1
  UNION ALL
  SELECT num.lead_isin, 2, num.tranche_no, 0, 'no original book runner info'
  FROM num WHERE num.isin NOT IN (SELECT isin FROM hb)
  UNION ALL
  SELECT num.lead_isin, 2, num.tranche_no, ms.member_no, 'cannot find syndicate bank id ' || ms.raw_name
  FROM num JOIN ms ON ms.isin = num.isin WHERE ms.company_id = -1
), per_deal AS (
  SELECT lead_isin, list(note ORDER BY g, t, m) AS parse_notes FROM notes GROUP BY lead_isin
)
SELECT num.isin, num.lead_isin, coalesce(p.parse_notes, []::VARCHAR[]) AS parse_notes
FROM num LEFT JOIN per_deal p ON p.lead_isin = num.lead_isin

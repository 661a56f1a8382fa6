-- Every (kind, name) with its company id, -1 when unresolved.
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
)
SELECT n.kind, n.name, coalesce(b.company_id, -1) AS company_id FROM n LEFT JOIN best b ON b.kind = n.kind AND b.name = n.name

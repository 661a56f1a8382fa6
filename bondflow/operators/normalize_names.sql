-- Distinct issuer, paying-agent and bank names with their lookup form.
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
)
SELECT kind, name, clean_name FROM n

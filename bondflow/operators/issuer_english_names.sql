-- Each bracket-free issuer name with the English name its titles use most (ties: first by text).
WITH t AS (
  SELECT regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_name,
         trim(regexp_replace(trim(english_title), '\s+[0-9][^ ]*$', '')) AS english_name
  FROM issues
), c AS (
  SELECT issuer_name, english_name, count(*) AS n FROM t
  WHERE issuer_name IS NOT NULL AND english_name IS NOT NULL AND english_name <> ''
  GROUP BY ALL
)
SELECT issuer_name, arg_min(english_name, struct_pack(a := -n, b := english_name)) AS english_name, max(n) AS n_titles
FROM c GROUP BY issuer_name

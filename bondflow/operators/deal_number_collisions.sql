-- Deal numbers held by two or more lead ISINs in the post log or posted file names.
WITH p AS (
  SELECT deal_number, lead_isin FROM post_log WHERE deal_number > 0
  UNION
  SELECT try_cast(regexp_extract(file_name, '_([0-9]+)\.json$', 1) AS BIGINT),
         regexp_extract(file_name, '^([^_]*?)(?:_.*|\.json)$', 1)
  FROM deal_docs WHERE regexp_matches(file_name, '_([0-9]+)\.json$')
)
SELECT deal_number, list(lead_isin ORDER BY lead_isin) AS lead_isins FROM p
GROUP BY deal_number HAVING count(*) >= 2

-- Rank eligibility per parsed document and tranche: false only for the lone placeholder member.
WITH b AS (
  SELECT file_name, regexp_replace(body, '^\x{FEFF}', '') AS b FROM deal_docs
), v AS (
  SELECT file_name, CASE WHEN json_valid(b) THEN b END AS j0 FROM b
), w AS (
  SELECT file_name,
    regexp_extract(file_name, '^([^_]*?)(?:_.*|\.json)$', 1) AS lead_isin,
    try_cast(regexp_extract(file_name, '_([0-9]+)\.json$', 1) AS BIGINT) AS deal_number,
    contains(file_name, '_') AS posted,
    CASE WHEN j0 IS NOT NULL AND json_type(j0) = 'OBJECT' THEN j0 END AS j
  FROM v
), tr AS (
  SELECT w.file_name, w.lead_isin, w.deal_number, w.posted, w.j, (g.i - 1) AS tranche_no,
         json_extract(w.j, '$.Tranches[' || (g.i - 1) || ']') AS t
  FROM w, generate_series(1, coalesce(json_array_length(w.j, '$.Tranches'), 0)::BIGINT) AS g(i)
  WHERE w.j IS NOT NULL
)
SELECT file_name, tranche_no::INTEGER AS tranche_no,
  NOT coalesce(json_array_length(t, '$.Syndicate') = 1 AND json_extract(t, '$.Syndicate[0].Id')::BIGINT = 141783, false) AS is_rank_eligible
FROM tr

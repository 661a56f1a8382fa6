-- Yearly league table of banks over rank-eligible tranches of posted documents.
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
, el AS (
  SELECT file_name, tranche_no, t,
    year(try_strptime(substr(json_extract_string(j, '$.SettlementComplexDate.Date'), 1, 10), '%Y-%m-%d')) AS yr
  FROM tr WHERE posted AND deal_number IS NOT NULL AND json_extract(t, '$.IsRankEligible')::BOOLEAN
), mem AS (
  SELECT el.file_name, el.tranche_no, el.yr, json_extract(el.t, '$.Syndicate[' || (g.i - 1) || ']') AS m
  FROM el, generate_series(1, coalesce(json_array_length(el.t, '$.Syndicate'), 0)::BIGINT) AS g(i)
), x AS (
  SELECT yr, json_extract(m, '$.Id')::BIGINT AS company_id, file_name, tranche_no,
    json_extract(m, '$.Participation')::DECIMAL(18,2) AS part,
    coalesce(list_contains(json_extract(m, '$.BankTitleIds')::INTEGER[], 2), false) AS lead
  FROM mem
), a AS (
  SELECT yr::INTEGER AS year, company_id, sum(part)::DECIMAL(28,2) AS credited_millions,
    count(DISTINCT file_name) AS n_deals, count(DISTINCT (file_name, tranche_no)) AS n_tranches,
    count(DISTINCT (file_name, tranche_no)) FILTER (WHERE lead) AS lead_tranches
  FROM x WHERE company_id IS NOT NULL AND company_id NOT IN (141783, -1) GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY year ORDER BY credited_millions DESC NULLS LAST))::INTEGER AS rank FROM a

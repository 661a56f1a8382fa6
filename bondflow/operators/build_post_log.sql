-- Post-log rows: every ISIN of each reviewed pending document, and every excluded warrant-deal ISIN.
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
, mem AS (
  SELECT tr.file_name, tr.tranche_no, json_extract(tr.t, '$.Syndicate[' || (g.i - 1) || ']') AS m
  FROM tr, generate_series(1, coalesce(json_array_length(tr.t, '$.Syndicate'), 0)::BIGINT) AS g(i)
  WHERE NOT tr.posted
), tchk AS (
  SELECT tr.file_name, tr.tranche_no,
    count(json_extract(m.m, '$.Participation')::DECIMAL(18,2)) AS n_parts,
    sum(json_extract(m.m, '$.Participation')::DECIMAL(18,2))::DECIMAL(28,2) AS parts,
    any_value(json_extract(tr.t, '$.CurrencyAmount')::DECIMAL(18,2)) AS amount,
    coalesce(bool_or(json_extract(m.m, '$.Id')::BIGINT = -1), false) AS bad_bank
  FROM tr LEFT JOIN mem m ON m.file_name = tr.file_name AND m.tranche_no = tr.tranche_no
  WHERE NOT tr.posted GROUP BY tr.file_name, tr.tranche_no
), tfail AS (
  SELECT file_name, arg_min(CASE WHEN n_parts > 0 AND parts IS DISTINCT FROM amount THEN 'CurrencyAmount'
                                 WHEN bad_bank THEN 'Syndicate.Id' END, tranche_no) AS f
  FROM tchk WHERE (n_parts > 0 AND parts IS DISTINCT FROM amount) OR bad_bank GROUP BY file_name
), r AS (
  SELECT w.lead_isin, CASE WHEN w.j IS NULL THEN 'body'
                           WHEN json_extract(w.j, '$.IssuerId')::BIGINT = -1 THEN 'IssuerId'
                           ELSE tfail.f END AS post_note
  FROM w LEFT JOIN tfail ON tfail.file_name = w.file_name WHERE NOT w.posted
), f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), k AS (
  SELECT isin, special_bond_type, regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g') AS issuer_key, listing_date,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM f WHERE listing_date IS NOT NULL
), d AS (
  SELECT *, replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem FROM k
), n AS (
  SELECT isin, first_value(isin) OVER w AS lead_isin,
         coalesce(contains(first_value(special_bond_type) OVER w, '일반채권 -분리형BW'), false) AS excluded
  FROM d WINDOW w AS (PARTITION BY issuer_key, listing_date, series_stem ORDER BY series, isin
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
, rec AS (
  SELECT r.lead_isin,
    CASE WHEN r.post_note IS NULL THEN ('0x' || substr(md5(r.lead_isin), 1, 15))::BIGINT + 1 ELSE 0 END AS deal_number,
    r.post_note,
    list_distinct(flatten(list_transform(range(coalesce(json_array_length(w.j, '$.Tranches'), 0)::BIGINT),
      lambda i: coalesce(from_json(json_extract(w.j, '$.Tranches[' || i || '].ISINs'), '["VARCHAR"]'), []::VARCHAR[])))) AS isins
  FROM r JOIN w ON w.lead_isin = r.lead_isin AND NOT w.posted
)
, sent AS (
  SELECT unnest(CASE WHEN len(isins) > 0 THEN isins ELSE [lead_isin] END) AS isin, lead_isin, deal_number, post_note FROM rec
)
(SELECT * FROM sent WHERE isin NOT IN (SELECT isin FROM n WHERE excluded)
 QUALIFY row_number() OVER (PARTITION BY isin ORDER BY deal_number <= 0, lead_isin) = 1)
UNION ALL
SELECT isin, lead_isin, -1::BIGINT, 'bond with warrants: not posted' FROM n WHERE excluded

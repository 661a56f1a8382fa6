-- Tranche counts, amounts and rank-eligible counts before and after each applied correction.
WITH b AS (
  SELECT file_name, regexp_replace(body, '^\x{FEFF}', '') AS b FROM deal_docs
), v AS (
  SELECT file_name, CASE WHEN json_valid(b) THEN b END AS j0 FROM b
), s AS (
  SELECT file_name, try_cast(regexp_extract(file_name, '_([0-9]+)\.json$', 1) AS BIGINT) AS deal_number,
    CASE WHEN j0 IS NOT NULL AND json_type(j0) = 'OBJECT' THEN j0 END AS j
  FROM v WHERE contains(file_name, '_')
), stored AS (
  SELECT * FROM s WHERE deal_number IS NOT NULL AND j IS NOT NULL
), corr AS (
  SELECT deal_number, arg_max(body, struct_pack(p := prepared_at, b := body)) AS c FROM corrections GROUP BY deal_number
), x AS (
  SELECT stored.*, corr.c,
    CASE WHEN corr.c IS NOT NULL AND json_valid(corr.c) THEN corr.c END AS c0
  FROM stored LEFT JOIN corr USING (deal_number)
), y AS (
  SELECT *, CASE WHEN c0 IS NOT NULL AND json_type(c0) = 'ARRAY' THEN c0 END AS nt,
    CASE WHEN json_type(j, '$.Tranches') = 'ARRAY' THEN json_extract(j, '$.Tranches') END AS ot
  FROM x
)
, t AS (
  SELECT deal_number, 'old' AS side, json_extract(ot, '$[' || (g.i - 1) || ']') AS t
  FROM y, generate_series(1, coalesce(json_array_length(ot), 0)::BIGINT) AS g(i) WHERE nt IS NOT NULL
  UNION ALL
  SELECT deal_number, 'new', json_extract(nt, '$[' || (g.i - 1) || ']')
  FROM y, generate_series(1, coalesce(json_array_length(nt), 0)::BIGINT) AS g(i) WHERE nt IS NOT NULL
), agg AS (
  SELECT deal_number, side, sum(json_extract(t, '$.CurrencyAmount')::DECIMAL(18,2))::DECIMAL(28,2) AS amount,
    count(*) FILTER (WHERE coalesce(json_extract(t, '$.IsRankEligible')::BOOLEAN, false)) AS eligible
  FROM t GROUP BY ALL
)
SELECT y.deal_number,
  coalesce(json_array_length(y.ot), 0)::INTEGER AS old_tranches, json_array_length(y.nt)::INTEGER AS new_tranches,
  o.amount AS old_amount, n.amount AS new_amount,
  coalesce(o.eligible, 0)::INTEGER AS old_eligible, coalesce(n.eligible, 0)::INTEGER AS new_eligible
FROM y LEFT JOIN agg o ON o.deal_number = y.deal_number AND o.side = 'old'
       LEFT JOIN agg n ON n.deal_number = y.deal_number AND n.side = 'new'
WHERE y.nt IS NOT NULL

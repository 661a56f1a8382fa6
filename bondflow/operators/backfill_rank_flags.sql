-- Stored deals: whether they are backfill candidates and how many tranches the backfill sets.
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
, cand AS (
  SELECT deal_number FROM post_log WHERE deal_number IS NOT NULL GROUP BY deal_number
  HAVING deal_number > 0 AND count(*) > 1 AND NOT bool_or(coalesce(contains(post_note, 'no original book runner info'), false))
), t AS (
  SELECT stored.deal_number, stored.file_name,
    count(*) FILTER (WHERE NOT coalesce(json_extract(stored.j, '$.Tranches[' || (g.i - 1) || '].IsRankEligible')::BOOLEAN, false)) AS n_unset
  FROM stored, generate_series(1, coalesce(json_array_length(stored.j, '$.Tranches'), 0)::BIGINT) AS g(i)
  GROUP BY ALL
)
SELECT stored.deal_number, cand.deal_number IS NOT NULL AS changed,
  CASE WHEN cand.deal_number IS NOT NULL THEN coalesce(t.n_unset, 0) ELSE 0 END::INTEGER AS n_tranches_set
FROM stored LEFT JOIN cand ON cand.deal_number = stored.deal_number
LEFT JOIN t ON t.file_name = stored.file_name

-- Stored deals with the latest correction's tranches when it is a JSON array.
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
SELECT deal_number, nt IS NOT NULL AS replaced,
  coalesce(json_array_length(coalesce(nt, ot)), 0)::INTEGER AS n_tranches,
  list_transform(range(coalesce(json_array_length(coalesce(nt, ot)), 0)::BIGINT),
                 lambda i: json_extract_string(coalesce(nt, ot), '$[' || i || '].ISINs[0]')) AS tranche_isins
FROM y

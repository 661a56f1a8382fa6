-- Pending documents with posting attempts, the last note and whether a posted file exists.
WITH d AS (
  SELECT file_name, regexp_extract(file_name, '^([^_]*?)(?:_.*|\.json)$', 1) AS lead_isin, contains(file_name, '_') AS posted
  FROM deal_docs
), t AS (
  SELECT lead_isin, count(DISTINCT run_id) AS n_attempts,
         arg_max_null(post_note, struct_pack(t := logged_at, r := run_id)) AS last_note
  FROM post_log GROUP BY lead_isin
)
SELECT d.file_name, d.lead_isin, coalesce(t.n_attempts, 0) AS n_attempts, t.last_note,
       d.lead_isin IN (SELECT lead_isin FROM d WHERE posted) AS posted_elsewhere
FROM d LEFT JOIN t ON d.lead_isin = t.lead_isin
WHERE NOT d.posted

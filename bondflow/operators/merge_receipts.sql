-- Every log row takes its deal's latest receipt (latest logged_at, then largest run_id).
WITH r AS (
  SELECT lead_isin, arg_max_null(struct_pack(deal_number := deal_number, post_note := post_note),
                                 struct_pack(t := logged_at, r := run_id)) AS rc
  FROM post_log WHERE deal_number IS NOT NULL GROUP BY lead_isin
)
SELECT p.run_id, p.isin, p.lead_isin,
  CASE WHEN r.lead_isin IS NOT NULL THEN r.rc.deal_number ELSE p.deal_number END AS deal_number,
  CASE WHEN r.lead_isin IS NOT NULL THEN r.rc.post_note ELSE p.post_note END AS post_note,
  p.logged_at
FROM post_log p LEFT JOIN r ON p.lead_isin = r.lead_isin

-- In deals with several log rows, rows take the lead row's number and its non-null note.
WITH g AS (
  SELECT lead_isin, count(*) AS n,
         arg_max_null(struct_pack(deal_number := deal_number, post_note := post_note),
                      struct_pack(t := logged_at, r := run_id)) FILTER (WHERE isin = lead_isin) AS lead,
         count(*) FILTER (WHERE isin = lead_isin) AS n_lead
  FROM post_log GROUP BY lead_isin
)
SELECT p.run_id, p.isin, p.lead_isin,
  CASE WHEN g.n > 1 AND g.n_lead > 0 THEN g.lead.deal_number ELSE p.deal_number END AS deal_number,
  CASE WHEN g.n > 1 AND g.n_lead > 0 AND g.lead.post_note IS NOT NULL THEN g.lead.post_note ELSE p.post_note END AS post_note,
  p.logged_at
FROM post_log p LEFT JOIN g ON p.lead_isin = g.lead_isin

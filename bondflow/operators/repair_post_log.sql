-- Recovered numbers from posted file names, then the lead row's outcome copied across each deal.
WITH n AS (
  SELECT regexp_extract(file_name, '^(.*)_([0-9]+)\.json$', 1) AS isin,
         max(try_cast(regexp_extract(file_name, '^(.*)_([0-9]+)\.json$', 2) AS BIGINT)) AS recovered
  FROM deal_docs WHERE regexp_full_match(file_name, '.*_[0-9]+\.json') GROUP BY 1
), s1 AS (
  SELECT p.run_id, p.isin, p.lead_isin, coalesce(n.recovered, p.deal_number) AS deal_number, p.post_note, p.logged_at
  FROM post_log p LEFT JOIN n ON p.isin = n.isin
), g AS (
  SELECT lead_isin, count(*) AS n,
         arg_max_null(struct_pack(deal_number := deal_number, post_note := post_note),
                      struct_pack(t := logged_at, r := run_id)) FILTER (WHERE isin = lead_isin) AS lead,
         count(*) FILTER (WHERE isin = lead_isin) AS n_lead
  FROM s1 GROUP BY lead_isin
)
SELECT p.run_id, p.isin, p.lead_isin,
  CASE WHEN g.n > 1 AND g.n_lead > 0 THEN g.lead.deal_number ELSE p.deal_number END AS deal_number,
  CASE WHEN g.n > 1 AND g.n_lead > 0 AND g.lead.post_note IS NOT NULL THEN g.lead.post_note ELSE p.post_note END AS post_note,
  p.logged_at
FROM s1 p LEFT JOIN g ON p.lead_isin = g.lead_isin

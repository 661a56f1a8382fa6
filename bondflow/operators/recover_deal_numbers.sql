-- Log rows take the largest number their ISIN was posted under (from file names).
WITH n AS (
  SELECT regexp_extract(file_name, '^(.*)_([0-9]+)\.json$', 1) AS isin,
         max(try_cast(regexp_extract(file_name, '^(.*)_([0-9]+)\.json$', 2) AS BIGINT)) AS recovered
  FROM deal_docs WHERE regexp_full_match(file_name, '.*_[0-9]+\.json') GROUP BY 1
)
SELECT p.run_id, p.isin, p.lead_isin, coalesce(n.recovered, p.deal_number) AS deal_number, p.post_note, p.logged_at
FROM post_log p LEFT JOIN n ON p.isin = n.isin

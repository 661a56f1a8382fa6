-- The search name per issuer: bracket-free, or its filing alias.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), k AS (
  SELECT isin, issuer_name, listing_date, settlement_date,
         coalesce(regexp_replace(regexp_extract(korean_title, '(?:^| )([0-9][^ ]*)', 1), '[(\[].*?[)\]]', '', 'g'), '') AS series
  FROM f WHERE listing_date IS NOT NULL
), d AS (
  SELECT *, replace(regexp_extract(series, '(?s)^(.*)-', 1), '-', '') AS series_stem FROM k
), n AS (
  SELECT *, first_value(isin) OVER w AS lead_isin, row_number() OVER w - 1 AS tranche_no
  FROM d WINDOW w AS (PARTITION BY issuer_name, listing_date, series_stem ORDER BY series, isin
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), leads AS (
  SELECT lead_isin, issuer_name, listing_date, series, substr(series, 4) AS series_suffix,
    CASE WHEN regexp_full_match(settlement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(settlement_date, '%Y-%m-%d')::DATE END AS settle
  FROM n WHERE tranche_no = 0
), fa AS (
  SELECT name, min(alias) AS alias FROM aliases WHERE kind = 'filing' GROUP BY name
), sn AS (
  SELECT DISTINCT issuer_name, coalesce(fa.alias, regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g')) AS search_name
  FROM issues LEFT JOIN fa ON fa.name = regexp_replace(issuer_name, '[(\[].*?[)\]]', '', 'g')
  WHERE issuer_name IS NOT NULL
), cand AS (
  SELECT l.lead_isin, fl.filing_id, fl.filed_date, fl.result_rank
  FROM leads l JOIN sn ON sn.issuer_name = l.issuer_name
  JOIN filings fl ON fl.company_name = sn.search_name AND contains(fl.title, '투자설명서')
   AND fl.filed_date BETWEEN l.settle - 4 AND l.settle + 3
  WHERE l.settle IS NOT NULL
), picked AS (
  SELECT c.lead_isin, arg_min(struct_pack(filing_id := c.filing_id,
           matched_key := CASE WHEN contains(fl.offering_html, l.series) THEN 'series' ELSE 'suffix' END),
         struct_pack(r := c.result_rank, f := c.filing_id)) AS p
  FROM cand c JOIN leads l ON l.lead_isin = c.lead_isin JOIN filings fl ON fl.filing_id = c.filing_id
  WHERE fl.offering_html IS NOT NULL AND (contains(fl.offering_html, l.series) OR contains(fl.offering_html, l.series_suffix))
  GROUP BY c.lead_isin
)
SELECT issuer_name, search_name FROM sn

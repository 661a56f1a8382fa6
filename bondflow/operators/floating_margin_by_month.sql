-- Count, average and range of floating margins per issue month.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), d AS (
  SELECT date_trunc('month', CASE WHEN regexp_full_match(settlement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(settlement_date, '%Y-%m-%d')::DATE END)::DATE AS month,
    coalesce(contains(special_issuance_conditions, '%') AND NOT contains(special_issuance_conditions, '^'), false) AS fl,
    try_cast(nullif(regexp_extract(special_issuance_conditions, '(?s)^[^%]*?([0-9.]*)%', 1), '') AS DECIMAL(12,6)) AS mg
  FROM f
)
SELECT month, count(*) AS n_tranches, avg(mg::DOUBLE) AS avg_margin, min(mg) AS min_margin, max(mg) AS max_margin
FROM d WHERE fl AND mg IS NOT NULL AND month IS NOT NULL GROUP BY month

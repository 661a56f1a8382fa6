-- Tranche count and issued millions per issue month, issue type and seniority.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), c AS (
  SELECT list, name, arg_min(id, pos) AS id FROM codes GROUP BY list, name
), d AS (
  SELECT date_trunc('month', CASE WHEN regexp_full_match(settlement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(settlement_date, '%Y-%m-%d')::DATE END)::DATE AS month,
    CASE WHEN coalesce(contains(special_issuance_conditions, '%') AND NOT contains(special_issuance_conditions, '^'), false)
         THEN 'Floating rate note' ELSE 'Fixed rate' END AS issue_type,
    CASE WHEN guarantee_collateral = '커버드본드' THEN 'Senior Secured' ELSE 'Senior Unsecured' END AS sname,
    CASE WHEN regexp_full_match(replace(issue_size, ',', ''), '\s*[+-]?[0-9]+\s*') THEN round(try_cast(trim(replace(issue_size, ',', '')) AS DECIMAL(20,0)) * 0.000001, 2)::DECIMAL(18,2) END AS size_m
  FROM f
)
SELECT d.month, d.issue_type, c.id::INTEGER AS seniority_id, count(*) AS n_tranches, sum(d.size_m)::DECIMAL(28,2) AS total_millions
FROM d LEFT JOIN c ON c.list = 'Seniority' AND c.name = d.sname
WHERE d.month IS NOT NULL GROUP BY ALL

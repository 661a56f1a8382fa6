-- Issued millions per maturity year of first rows; undated tranches under a null year.
WITH f AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY isin ORDER BY pos) = 1
), d AS (
  SELECT CASE WHEN regexp_full_match(maturity_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(maturity_date, '%Y-%m-%d')::DATE END AS m, coalesce(try_cast(trim(coupon_rate) AS DECIMAL(30,10)) = 0, false) AS zero, CASE WHEN regexp_full_match(replace(issue_size, ',', ''), '\s*[+-]?[0-9]+\s*') THEN round(try_cast(trim(replace(issue_size, ',', '')) AS DECIMAL(20,0)) * 0.000001, 2)::DECIMAL(18,2) END AS size_m FROM f
)
SELECT CASE WHEN m IS NULL OR year(m) = 9999 OR zero THEN NULL ELSE year(m) END::INTEGER AS maturity_year,
       count(*) AS n_tranches, sum(size_m)::DECIMAL(28,2) AS total_millions
FROM d GROUP BY 1

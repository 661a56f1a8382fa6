-- Tagged maturity: 8 (undated) for a missing or invalid date, year 9999 or a zero coupon; else 1.
WITH d AS (
  SELECT pos,
    CASE WHEN regexp_full_match(maturity_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(maturity_date, '%Y-%m-%d')::DATE END AS m,
    coalesce(try_cast(trim(coupon_rate) AS DECIMAL(30,10)) = 0, false) AS zero
  FROM issues
)
SELECT pos,
  CASE WHEN m IS NULL OR year(m) = 9999 OR zero THEN 8 ELSE 1 END::INTEGER AS maturity_type_id,
  CASE WHEN m IS NULL OR year(m) = 9999 OR zero THEN NULL ELSE m END AS maturity_date
FROM d

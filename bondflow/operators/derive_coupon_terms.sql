-- Fixed or floating; fixed carries the rounded coupon, floating the margin, discount margin and basis.
WITH d AS (
  SELECT pos, coupon_rate,
    coalesce(contains(special_issuance_conditions, '%') AND NOT contains(special_issuance_conditions, '^'), false) AS fl,
    try_cast(nullif(regexp_extract(special_issuance_conditions, '(?s)^[^%]*?([0-9.]*)%', 1), '') AS DECIMAL(12,6)) AS mg
  FROM issues
)
SELECT pos,
  CASE WHEN fl THEN 'Floating rate note' ELSE 'Fixed rate' END AS issue_type,
  CASE WHEN NOT fl THEN round(try_cast(trim(coupon_rate) AS DECIMAL(30,10)), 2)::DECIMAL(12,6) END AS coupon,
  CASE WHEN fl THEN mg END AS margin,
  CASE WHEN fl THEN (mg * 100)::DECIMAL(12,6) END AS discount_margin_bp,
  CASE WHEN fl THEN 7 END::INTEGER AS basis_id
FROM d

-- Coupon frequency code from the calculation cycle; fixed tranches store it as coupon
-- frequency, floating ones as coupon-set frequency.
WITH c AS (
  SELECT list, name, arg_min(id, pos) AS id FROM codes GROUP BY list, name
), d AS (
  SELECT pos,
    coalesce(contains(special_issuance_conditions, '%') AND NOT contains(special_issuance_conditions, '^'), false) AS fl,
    CASE WHEN initial_interest_payment_date IS NULL THEN 'None'
         ELSE CASE try_cast(trim(interest_calculation_cycle_months) AS DECIMAL(20,6))
              WHEN 12 THEN 'Annual' WHEN 6 THEN 'Semi-Annual' WHEN 3 THEN 'Quarterly' WHEN 1 THEN 'Monthly' END
    END AS fname
  FROM issues
), j AS (
  SELECT d.pos, d.fl, CASE WHEN d.fname IS NULL THEN -1 ELSE c.id END AS fid
  FROM d LEFT JOIN c ON c.list = 'CouponFrequency' AND c.name = d.fname
)
SELECT pos, CASE WHEN NOT fl THEN fid END::INTEGER AS coupon_frequency_id,
       CASE WHEN fl THEN fid END::INTEGER AS coupon_set_frequency_id
FROM j

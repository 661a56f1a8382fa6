-- Settlement and accrual dates, previous-weekday announcement and pricing dates, first coupon date.
WITH d AS (
  SELECT pos,
    CASE WHEN regexp_full_match(settlement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(settlement_date, '%Y-%m-%d')::DATE END AS s,
    CASE WHEN regexp_full_match(initial_interest_payment_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(initial_interest_payment_date, '%Y-%m-%d')::DATE END AS fc
  FROM issues
)
SELECT pos, s AS settlement_date, s AS accrual_date,
       s - CASE isodow(s) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS announcement_date,
       s - CASE isodow(s) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS pricing_date,
       fc AS first_coupon_date
FROM d

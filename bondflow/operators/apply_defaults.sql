-- The constant tranche fields for every distinct ISIN.
SELECT DISTINCT isin, 1 AS market_type_id, 3 AS bearer_registered_id, 89 AS currency_id, 10 AS denominations,
  100::DECIMAL(12,6) AS issue_price_percentage, 100::DECIMAL(12,6) AS redemption_price_percentage,
  [681] AS governing_law_ids, [122] AS listing_ids, false AS is_international_market, false AS is_fungible,
  false AS is_collateralized, false AS is_rule144a
FROM issues

-- Seniority code from the guarantee text; subordinated when the code is neither 1 nor 2.
WITH c AS (
  SELECT list, name, arg_min(id, pos) AS id FROM codes GROUP BY list, name
), d AS (
  SELECT pos, CASE WHEN guarantee_collateral = '커버드본드' THEN 'Senior Secured' ELSE 'Senior Unsecured' END AS sname
  FROM issues
)
SELECT d.pos, c.id::INTEGER AS seniority_id, NOT coalesce(c.id IN (1, 2), false) AS is_subordinated
FROM d LEFT JOIN c ON c.list = 'Seniority' AND c.name = d.sname

-- Deal numbers above 0 with more than one log row and no missing-bookrunner note.
SELECT deal_number, count(*) AS n_rows FROM post_log
WHERE deal_number IS NOT NULL GROUP BY deal_number
HAVING deal_number > 0 AND count(*) > 1
   AND NOT bool_or(coalesce(contains(post_note, 'no original book runner info'), false))

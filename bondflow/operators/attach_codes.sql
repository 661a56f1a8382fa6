-- Code id per (list, name): the row with the smallest position wins.
SELECT list, name, arg_min(id, pos) AS id FROM codes GROUP BY list, name

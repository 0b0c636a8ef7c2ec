SELECT CAST(row_number() OVER (ORDER BY n_items DESC, developer) AS INTEGER) AS rank, developer, n_items
FROM (SELECT developer, count(*) AS n_items FROM clean_catalog WHERE developer IS NOT NULL GROUP BY developer)
ORDER BY rank LIMIT 10

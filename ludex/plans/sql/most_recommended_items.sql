SELECT CAST(row_number() OVER (ORDER BY n_recommend DESC, item_id) AS INTEGER) AS rank, item_id, n_recommend
FROM (SELECT item_id, count(*) AS n_recommend FROM clean_reviews WHERE recommend GROUP BY item_id)
ORDER BY rank LIMIT 10

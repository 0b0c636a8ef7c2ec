SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, user_id) AS INTEGER) AS rank, user_id, n_reviews
FROM (SELECT user_id, count(*) AS n_reviews FROM clean_reviews GROUP BY user_id)
ORDER BY rank LIMIT 10

, counts AS (
  SELECT token, count(*) FILTER (WHERE recommend) AS n_recommended, count(*) FILTER (WHERE NOT recommend) AS n_other
  FROM (SELECT DISTINCT user_id, posted, item_id, recommend, review, token FROM review_tokens) GROUP BY token
),
chances AS (
  SELECT *, (n_recommended + 1) / ((SELECT count(*) FROM clean_reviews WHERE recommend) + 2) AS p,
    (n_other + 1) / ((SELECT count(*) FROM clean_reviews WHERE NOT recommend) + 2) AS q
  FROM counts
)
SELECT token, n_recommended, n_other, p / (p + q) AS score FROM chances WHERE token NOT IN (SELECT token FROM sentiment_lexicon)

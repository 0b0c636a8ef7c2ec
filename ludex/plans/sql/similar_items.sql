, cells AS (SELECT user_id, item_id, avg(sentiment_analysis) AS s FROM scored GROUP BY 1, 2),
pos AS (SELECT * FROM cells WHERE s > 0),
norms AS (SELECT item_id, sqrt(sum(s * s)) AS n FROM pos GROUP BY 1),
dots AS (
  SELECT a.item_id AS i, b.item_id AS j, sum(a.s * b.s) AS dot
  FROM pos a JOIN pos b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY 1, 2
),
sims AS (
  SELECT i, j, dot / (ni.n * nj.n) AS similarity
  FROM dots JOIN norms ni ON ni.item_id = i JOIN norms nj ON nj.item_id = j
  WHERE dot > 0
)
SELECT i AS item_id, CAST(rank AS INTEGER) AS rank, j AS similar_item_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY i ORDER BY round(similarity, 9) DESC, j) AS rank FROM sims
) WHERE rank <= 5

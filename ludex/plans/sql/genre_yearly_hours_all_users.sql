, genre_items AS (SELECT DISTINCT genre, item_id FROM catalog_genre WHERE item_id IS NOT NULL),
user_hours AS (
  SELECT g.genre, l.user_id, sum(l.playtime_forever) AS h
  FROM clean_library l JOIN genre_items g ON g.item_id = l.item_id
  GROUP BY 1, 2
),
top AS (
  SELECT genre, user_id AS top_user FROM user_hours
  QUALIFY row_number() OVER (PARTITION BY genre ORDER BY h DESC, user_id) = 1
),
yearly AS (
  SELECT g.genre, c.year, sum(l.playtime_forever) AS hours
  FROM clean_library l
  JOIN genre_items g ON g.item_id = l.item_id
  JOIN clean_catalog c ON c.item_id = l.item_id
  WHERE c.year IS NOT NULL
  GROUP BY 1, 2
)
SELECT y.genre, t.top_user, y.year, CAST(y.hours AS BIGINT) AS hours
FROM yearly y JOIN top t USING (genre)

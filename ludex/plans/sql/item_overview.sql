, players AS (
  SELECT user_id, item_id, max(playtime_forever) AS minutes FROM clean_library WHERE item_id IS NOT NULL GROUP BY 1, 2
),
played AS (
  SELECT item_id, count(*) AS n_players, CAST(sum(minutes) AS BIGINT) AS minutes, median(minutes) AS median_minutes FROM players GROUP BY 1
),
reviewed AS (
  SELECT item_id, count(*) AS n_reviews, count(*) FILTER (WHERE recommend) AS n_recommended,
    count(*) FILTER (WHERE sentiment_analysis = 0) AS n_negative, count(*) FILTER (WHERE sentiment_analysis = 2) AS n_positive,
    count(*) FILTER (WHERE (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM players)) AS n_unplayed
  FROM scored GROUP BY 1
),
names AS (
  SELECT item_id, min(item_name) AS item_name FROM clean_catalog GROUP BY 1
)
SELECT item_id, item_name, coalesce(n_players, 0), coalesce(minutes, 0), median_minutes, coalesce(n_reviews, 0), coalesce(n_recommended, 0),
  coalesce(n_negative, 0), coalesce(n_positive, 0), coalesce(n_unplayed, 0)
FROM names FULL JOIN played USING (item_id) FULL JOIN reviewed USING (item_id)

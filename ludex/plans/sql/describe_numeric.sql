, long AS (
  SELECT 'items' AS table_name, 'items_count' AS column_name, CAST(items_count AS DOUBLE) AS v FROM clean_library
  UNION ALL SELECT 'items', 'item_id', CAST(item_id AS DOUBLE) FROM clean_library
  UNION ALL SELECT 'items', 'playtime_forever', CAST(playtime_forever AS DOUBLE) FROM clean_library
  UNION ALL SELECT 'reviews_sa', 'item_id', CAST(item_id AS DOUBLE) FROM scored
  UNION ALL SELECT 'reviews_sa', 'year_posted', CAST(year_posted AS DOUBLE) FROM scored
  UNION ALL SELECT 'reviews_sa', 'sentiment_analysis', CAST(sentiment_analysis AS DOUBLE) FROM scored
)
SELECT table_name, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long WHERE v IS NOT NULL
GROUP BY 1, 2

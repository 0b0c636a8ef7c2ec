, links AS (
  SELECT 'library_item_id' AS link, CAST(item_id AS VARCHAR) AS value, item_id IN (SELECT item_id FROM clean_catalog) AS found FROM clean_library
  UNION ALL SELECT 'library_item_name', item_name, item_name IN (SELECT item_name FROM clean_catalog) FROM clean_library
  UNION ALL SELECT 'review_item_id', CAST(item_id AS VARCHAR), item_id IN (SELECT item_id FROM clean_catalog) FROM clean_reviews
  UNION ALL SELECT 'review_user_id', user_id, user_id IN (SELECT user_id FROM clean_library) FROM clean_reviews
)
SELECT link, count(*) AS n_rows, count(*) FILTER (WHERE found IS NOT TRUE) AS n_unmatched_rows,
  count(DISTINCT value) FILTER (WHERE found IS NOT TRUE) AS n_unmatched_values
FROM links GROUP BY link

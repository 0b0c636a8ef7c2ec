, counts AS (
  SELECT item_id, count(*) AS positive_count FROM scored WHERE sentiment_analysis = 2 GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY positive_count DESC, item_id, item_name) AS INTEGER) AS rank, item_id, item_name, positive_count
FROM counts JOIN clean_catalog USING (item_id)
ORDER BY rank LIMIT 10

, counts AS (
  SELECT item_id, count(*) AS negative_count FROM scored WHERE sentiment_analysis = 0 GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY negative_count DESC, item_id, item_name) AS INTEGER) AS rank, item_id, item_name, negative_count
FROM counts JOIN clean_catalog USING (item_id)
ORDER BY rank LIMIT 10

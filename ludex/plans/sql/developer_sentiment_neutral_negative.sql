, dev_items AS (SELECT DISTINCT developer, item_id FROM clean_catalog WHERE developer IS NOT NULL)
SELECT d.developer,
  count(*) FILTER (WHERE s.sentiment_analysis = 2) AS positive,
  count(*) FILTER (WHERE s.sentiment_analysis = 1) AS negative
FROM dev_items d LEFT JOIN scored s ON s.item_id = d.item_id
GROUP BY 1

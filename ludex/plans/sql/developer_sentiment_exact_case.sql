SELECT c.developer AS developer,
  count(*) FILTER (WHERE s.sentiment_analysis = 0) AS negative,
  count(*) FILTER (WHERE s.sentiment_analysis = 2) AS positive
FROM clean_catalog c LEFT JOIN scored s ON s.item_id = c.item_id
WHERE c.developer IS NOT NULL
GROUP BY 1

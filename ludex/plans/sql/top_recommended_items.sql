, counts AS (
  SELECT item_id, count(*) AS recommend_count FROM scored WHERE recommend GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY recommend_count DESC, item_id, item_name) AS INTEGER) AS rank, item_id, item_name, recommend_count
FROM counts JOIN clean_catalog USING (item_id)
ORDER BY rank LIMIT 10

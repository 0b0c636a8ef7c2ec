, counts AS (
  SELECT item_id, count(*) AS n FROM scored WHERE recommend AND sentiment_analysis > 0 GROUP BY item_id
),
year_items AS (SELECT DISTINCT year, item_id FROM clean_catalog WHERE year IS NOT NULL),
ranked AS (
  SELECT y.year, y.item_id, c.n, row_number() OVER (PARTITION BY y.year ORDER BY c.n DESC, y.item_id) AS rank
  FROM year_items y JOIN counts c USING (item_id)
)
SELECT r.year, CAST(r.rank AS INTEGER) AS rank, r.item_id, r.n, c.developer
FROM ranked r JOIN clean_catalog c ON c.item_id = r.item_id AND c.year = r.year
WHERE r.rank <= 3

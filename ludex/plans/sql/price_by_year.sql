SELECT year, count(*) AS n_items,
  CAST(100 AS DOUBLE) * count(*) FILTER (WHERE price = 0) / count(*) AS free_pct,
  quantile_cont(price, 0.25) AS price_q25, quantile_cont(price, 0.5) AS price_median,
  quantile_cont(price, 0.75) AS price_q75
FROM clean_catalog
WHERE year IS NOT NULL
GROUP BY year

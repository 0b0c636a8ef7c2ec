, owned AS (SELECT DISTINCT user_id, item_id FROM clean_library),
lib AS (
  SELECT o.user_id, coalesce(sum(c.price), 0) AS spend
  FROM owned o LEFT JOIN clean_catalog c ON c.item_id = o.item_id
  GROUP BY o.user_id
),
lib_rows AS (SELECT user_id, count(*) AS n_rows FROM clean_library GROUP BY user_id),
rev AS (
  SELECT user_id, round_even(CAST(100 AS DOUBLE) * (count(*) FILTER (WHERE recommend) / count(*)), 1) AS recommend_pct
  FROM scored GROUP BY user_id
)
SELECT coalesce(lib.user_id, rev.user_id) AS user_id,
  CAST(coalesce(lib.spend, 0) AS DOUBLE) AS spend,
  CAST(coalesce(rev.recommend_pct, 0) AS DOUBLE) AS recommend_pct,
  coalesce(lib_rows.n_rows, 0) AS n_rows
FROM lib JOIN lib_rows USING (user_id) FULL OUTER JOIN rev ON lib.user_id = rev.user_id

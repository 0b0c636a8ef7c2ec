, lengths AS (
  SELECT user_id, posted, item_id, recommend, review, year_posted,
    len(list_filter(regexp_split_to_array(review, '\s+'), lambda x: x <> '')) AS words,
    CASE WHEN review = '' THEN 0 ELSE coalesce(s, 0) END AS s
  FROM clean_reviews LEFT JOIN review_sums USING (user_id, posted, item_id, recommend, review, year_posted)
)
SELECT CAST(CASE WHEN s / sqrt(s * s + 15) >= 0.05 THEN 2 WHEN s / sqrt(s * s + 15) <= -0.05 THEN 0 ELSE 1 END AS INTEGER) AS sentiment_analysis,
  count(*) AS n_reviews, avg(words) AS mean_words, min(words) AS min_words,
  quantile_cont(words, 0.25) AS q25, quantile_cont(words, 0.5) AS median, quantile_cont(words, 0.75) AS q75,
  quantile_cont(words, 0.9) AS q90, quantile_cont(words, 0.99) AS q99, max(words) AS max_words
FROM lengths GROUP BY 1

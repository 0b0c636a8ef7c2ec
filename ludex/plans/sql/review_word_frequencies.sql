, words AS (
  SELECT unnest(regexp_split_to_array(lower(review), '[^\p{L}\p{N}]+')) AS word FROM clean_reviews
)
SELECT word, count(*) AS n FROM words
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
GROUP BY word

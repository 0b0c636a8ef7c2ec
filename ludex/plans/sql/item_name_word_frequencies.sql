, words AS (
  SELECT unnest(regexp_split_to_array(lower(item_name), '[^\p{L}\p{N}]+')) AS word FROM clean_library
  WHERE item_name IS NOT NULL
)
SELECT word, count(*) AS n FROM words
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
GROUP BY word

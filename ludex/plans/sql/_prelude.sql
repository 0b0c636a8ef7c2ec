-- Cleaned tables shared by every reference query (DuckDB dialect); each query file
-- continues this WITH list.
WITH
latest_reviews AS (
  SELECT * FROM user_reviews
  QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY user_id)
),
review_elements AS (
  SELECT user_id, unnest(reviews) AS r FROM latest_reviews
),
parsed_reviews AS (
  SELECT user_id,
    CASE WHEN starts_with(r.posted, 'Posted ')
          AND regexp_matches(regexp_replace(substr(r.posted, 8), '\.+$', ''), '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
         THEN CAST(try_strptime(regexp_replace(substr(r.posted, 8), '\.+$', ''), '%B %d, %Y') AS DATE) END AS posted,
    CASE WHEN regexp_matches(r.item_id, '^[0-9]+$') THEN try_cast(r.item_id AS BIGINT) END AS item_id,
    coalesce(r.recommend, false) AS recommend,
    r.review AS review
  FROM review_elements
),
clean_reviews AS (
  SELECT DISTINCT user_id, posted, item_id, recommend, review, CAST(year(posted) AS INTEGER) AS year_posted
  FROM parsed_reviews
  WHERE posted IS NOT NULL AND item_id IS NOT NULL AND review IS NOT NULL
),
latest_library AS (
  SELECT * FROM user_library
  QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY user_id)
),
library_elements AS (
  SELECT user_id, items_count, unnest(items) AS i FROM latest_library
),
clean_library AS (
  SELECT DISTINCT user_id, items_count,
    CASE WHEN regexp_matches(i.item_id, '^[0-9]+$') THEN try_cast(i.item_id AS BIGINT) END AS item_id,
    i.item_name AS item_name,
    i.playtime_forever AS playtime_forever
  FROM library_elements
  WHERE i.playtime_forever > 0
),
catalog_base AS (
  SELECT
    CASE WHEN regexp_matches(id, '^[0-9]+$') THEN try_cast(id AS BIGINT) END AS item_id,
    app_name AS item_name,
    CASE WHEN regexp_matches(developer, '^\s*$') THEN NULL ELSE developer END AS developer,
    release_date,
    CASE WHEN regexp_matches(price, '^[0-9]+(\.[0-9]+)?$') THEN try_cast(price AS DOUBLE) END AS price,
    genres,
    CASE WHEN regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(year(try_strptime(release_date, '%Y-%m-%d')) AS INTEGER) END AS year,
    line_no
  FROM catalog_raw
  WHERE id IS NOT NULL AND release_date IS NOT NULL AND genres IS NOT NULL AND app_name IS NOT NULL
),
catalog_kept AS (
  SELECT * FROM catalog_base WHERE item_id IS NOT NULL
),
clean_catalog AS (
  SELECT item_id, item_name, developer, release_date,
    CAST(coalesce(price, (SELECT median(price) FROM catalog_kept)) AS DOUBLE) AS price,
    genres, year
  FROM catalog_kept
  QUALIFY row_number() OVER (PARTITION BY item_name, release_date, item_id ORDER BY line_no) = 1
),
catalog_genre AS (
  SELECT item_id, item_name, developer, release_date, price, year, genre
  FROM (SELECT *, unnest(genres) AS genre FROM clean_catalog)
  WHERE genre IS NOT NULL
),
review_pieces AS (
  SELECT user_id, posted, item_id, recommend, review, year_posted,
    lower(unnest(list_filter(regexp_split_to_array(review, '\s+'), lambda x: x <> ''))) AS piece
  FROM clean_reviews
),
review_tokens AS (
  SELECT *,
    CASE WHEN regexp_replace(piece, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') = '' THEN piece
         ELSE regexp_replace(piece, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') END AS token
  FROM review_pieces
),
review_sums AS (
  SELECT t.user_id, t.posted, t.item_id, t.recommend, t.review, t.year_posted, sum(l.valence) AS s
  FROM review_tokens t JOIN sentiment_lexicon l ON l.token = t.token AND l.kind = 'valence'
  GROUP BY ALL
),
scored AS (
  SELECT c.user_id, c.posted, c.item_id, c.recommend, c.year_posted,
    CAST(CASE WHEN c.review = '' THEN 1
         WHEN coalesce(s.s, 0) / sqrt(coalesce(s.s, 0) * coalesce(s.s, 0) + 15) >= 0.05 THEN 2
         WHEN coalesce(s.s, 0) / sqrt(coalesce(s.s, 0) * coalesce(s.s, 0) + 15) <= -0.05 THEN 0
         ELSE 1 END AS INTEGER) AS sentiment_analysis
  FROM clean_reviews c
  LEFT JOIN review_sums s
    ON s.user_id = c.user_id AND s.posted = c.posted AND s.item_id = c.item_id
   AND s.recommend = c.recommend AND s.review = c.review AND s.year_posted = c.year_posted
)

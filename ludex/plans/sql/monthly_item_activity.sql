, fetches AS (
  SELECT user_id, crawled_at, lag(crawled_at) OVER (PARTITION BY user_id ORDER BY crawled_at) AS before
  FROM (SELECT DISTINCT user_id, crawled_at FROM user_library WHERE len(items) > 0)
),
elements AS (
  SELECT user_id, crawled_at, unnest(items) AS i FROM user_library WHERE len(items) > 0
),
played AS (
  SELECT user_id, crawled_at, try_cast(i.item_id AS BIGINT) AS item_id, max(coalesce(i.playtime_forever, 0)) AS playtime
  FROM elements WHERE regexp_matches(i.item_id, '^[0-9]+$') GROUP BY ALL
),
gains AS (
  SELECT p.user_id, p.crawled_at, p.item_id, p.playtime - coalesce(b.playtime, 0) AS gain
  FROM played p JOIN fetches f USING (user_id, crawled_at)
  LEFT JOIN played b ON b.user_id = p.user_id AND b.crawled_at = f.before AND b.item_id = p.item_id
  WHERE f.before IS NOT NULL AND p.item_id IS NOT NULL
)
SELECT item_id, CAST(date_trunc('month', crawled_at) AS DATE) AS month, CAST(sum(gain) AS BIGINT) AS minutes, count(DISTINCT user_id) AS n_players
FROM gains WHERE gain > 0 GROUP BY 1, 2

, tagged AS (
  SELECT *, CASE WHEN posted IS NULL THEN 'posted_unparsed' WHEN item_id IS NULL THEN 'item_id_invalid'
                 WHEN review IS NULL THEN 'review_null' END AS reason
  FROM parsed_reviews
),
valid AS (SELECT count(*) AS n_all, count(DISTINCT (user_id, posted, item_id, recommend, review)) AS n_kept FROM tagged WHERE reason IS NULL),
counts AS (
  SELECT reason, count(*) AS n FROM tagged WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'repeat', n_all - n_kept FROM valid
  UNION ALL SELECT 'kept', n_kept FROM valid
)
SELECT r.reason, coalesce(c.n, 0) AS n
FROM (VALUES ('posted_unparsed'), ('item_id_invalid'), ('review_null'), ('repeat'), ('kept')) r(reason)
LEFT JOIN counts c USING (reason)

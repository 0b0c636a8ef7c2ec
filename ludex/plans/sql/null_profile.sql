, review_fields AS (SELECT unnest(reviews) AS r FROM user_reviews),
item_fields AS (SELECT unnest(items) AS i FROM user_library)
SELECT 'user_reviews' AS table_name, f.field, (SELECT count(*) FROM review_fields) AS n_elements,
  CASE f.field WHEN 'funny' THEN (SELECT count(*) FROM review_fields WHERE r.funny IS NULL)
    WHEN 'posted' THEN (SELECT count(*) FROM review_fields WHERE r.posted IS NULL)
    WHEN 'last_edited' THEN (SELECT count(*) FROM review_fields WHERE r.last_edited IS NULL)
    WHEN 'item_id' THEN (SELECT count(*) FROM review_fields WHERE r.item_id IS NULL)
    WHEN 'helpful' THEN (SELECT count(*) FROM review_fields WHERE r.helpful IS NULL)
    WHEN 'recommend' THEN (SELECT count(*) FROM review_fields WHERE r.recommend IS NULL)
    WHEN 'review' THEN (SELECT count(*) FROM review_fields WHERE r.review IS NULL) END AS n_null
FROM (VALUES ('funny'), ('posted'), ('last_edited'), ('item_id'), ('helpful'), ('recommend'), ('review')) f(field)
UNION ALL
SELECT 'user_library', f.field, (SELECT count(*) FROM item_fields),
  CASE f.field WHEN 'item_id' THEN (SELECT count(*) FROM item_fields WHERE i.item_id IS NULL)
    WHEN 'item_name' THEN (SELECT count(*) FROM item_fields WHERE i.item_name IS NULL)
    WHEN 'playtime_forever' THEN (SELECT count(*) FROM item_fields WHERE i.playtime_forever IS NULL)
    WHEN 'playtime_2weeks' THEN (SELECT count(*) FROM item_fields WHERE i.playtime_2weeks IS NULL) END
FROM (VALUES ('item_id'), ('item_name'), ('playtime_forever'), ('playtime_2weeks')) f(field)

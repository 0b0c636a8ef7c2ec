, pairs AS (
  SELECT DISTINCT g.*, l.user_id AS l_user_id, l.items_count AS l_items_count, l.item_id AS l_item_id,
    l.item_name AS l_item_name, l.playtime_forever AS l_playtime
  FROM catalog_genre g JOIN clean_library l ON g.item_name = l.item_name
),
hours AS (SELECT genre, l_user_id AS user_id, sum(l_playtime) AS hours FROM pairs GROUP BY 1, 2)
SELECT genre, user_id, CAST(hours AS BIGINT) AS hours FROM hours
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY hours DESC, user_id) = 1

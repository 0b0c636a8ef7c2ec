SELECT CAST(row_number() OVER (ORDER BY playtime_forever DESC, user_id, item_id NULLS LAST, item_name) AS INTEGER) AS rank,
  user_id, items_count, item_id, item_name, playtime_forever
FROM clean_library
ORDER BY rank LIMIT 10

, recent AS (
  SELECT DISTINCT user_id, items_count,
    CASE WHEN regexp_matches(i.item_id, '^[0-9]+$') THEN try_cast(i.item_id AS BIGINT) END AS item_id,
    i.item_name AS item_name, i.playtime_forever AS playtime_forever, i.playtime_2weeks AS playtime_2weeks
  FROM library_elements WHERE i.playtime_forever > 0
),
vals AS (SELECT CAST(playtime_2weeks AS DOUBLE) AS v FROM recent WHERE playtime_2weeks BETWEEN 0 AND 100),
binned AS (SELECT least(CAST(floor(v) AS BIGINT) + 1, 100) AS bin, count(*) AS n FROM vals GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, CAST(b.bin - 1 AS DOUBLE) AS lower, CAST(b.bin AS DOUBLE) AS upper, coalesce(binned.n, 0) AS n
FROM range(1, 101) b(bin) LEFT JOIN binned USING (bin)

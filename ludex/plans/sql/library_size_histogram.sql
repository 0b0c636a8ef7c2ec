, vals AS (SELECT CAST(items_count AS DOUBLE) AS v FROM clean_library WHERE items_count BETWEEN 0 AND 3000),
binned AS (
  SELECT least(CAST(floor((v - 0) / ((3000 - 0) / 30.0)) AS BIGINT) + 1, 30) AS bin, count(*) AS n
  FROM vals GROUP BY 1
)
SELECT CAST(b.bin AS INTEGER) AS bin, 0 + (b.bin - 1) * ((3000 - 0) / 30.0) AS lower,
  0 + b.bin * ((3000 - 0) / 30.0) AS upper, coalesce(binned.n, 0) AS n
FROM range(1, 30 + 1) b(bin) LEFT JOIN binned USING (bin)

, vals AS (SELECT CAST(items_count AS DOUBLE) AS v FROM clean_library WHERE items_count IS NOT NULL),
binned AS (
  SELECT CASE WHEN (SELECT max(v) - min(v) FROM vals) > 0
              THEN least(CAST(floor((v - (SELECT min(v) FROM vals)) / ((SELECT max(v) - min(v) FROM vals) / 30.0)) AS BIGINT) + 1, 30)
              ELSE 1 END AS bin,
         count(*) AS n
  FROM vals GROUP BY 1
)
SELECT CAST(b.bin AS INTEGER) AS bin,
  (SELECT min(v) FROM vals) + (b.bin - 1) * ((SELECT max(v) - min(v) FROM vals) / 30.0) AS lower,
  (SELECT min(v) FROM vals) + b.bin * ((SELECT max(v) - min(v) FROM vals) / 30.0) AS upper,
  coalesce(binned.n, 0) AS n
FROM range(1, 31) b(bin) LEFT JOIN binned USING (bin)

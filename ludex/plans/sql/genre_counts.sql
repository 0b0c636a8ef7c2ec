SELECT genre, count(*) AS n_items FROM catalog_genre GROUP BY genre

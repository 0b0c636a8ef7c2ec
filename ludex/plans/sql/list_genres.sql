SELECT DISTINCT genre FROM catalog_genre

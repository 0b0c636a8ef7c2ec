SELECT recommend, count(*) AS n FROM clean_reviews GROUP BY recommend

SELECT decade, rank, film, avg_rating, avg_popularity FROM (
    SELECT decade, film, avg_rating, avg_popularity,
           CAST(row_number() OVER (PARTITION BY decade ORDER BY rating_key DESC NULLS LAST,
                                   popularity_key DESC NULLS LAST, film ASC) AS INTEGER) AS rank
    FROM (SELECT decade, film, {mean:rating} AS avg_rating, {mean:popularity} AS avg_popularity,
                 {key:rating} AS rating_key, {key:popularity} AS popularity_key
          FROM subgenre_view GROUP BY decade, film))
WHERE rank <= 3
